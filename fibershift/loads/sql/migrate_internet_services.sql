SELECT r.plan AS name, r.id_reservation_onu,
       (SELECT arg_min(v.id, v.pos) FROM target_vlans v WHERE v.vid = b.vlan) AS vlan_id,
       b.bw_up AS max_upstream, b.bw_down AS max_downstream, NOT routes AS bridge_enabled,
       if(routes, coalesce(l.local_ip, '192.168.1.1'), NULL) AS lan_ip,
       if(routes, coalesce(l.dhcp_iprange_start, '192.168.1.2'), NULL) AS dhcp_start,
       if(routes, coalesce(l.dhcp_iprange_end, '192.168.1.254'), NULL) AS dhcp_end,
       EXISTS (FROM target_vlans v WHERE v.vid = b.vlan) AS ready
FROM subscriptions r
JOIN bridge b ON b.id_onu_profile = r.id_onu_profile AND b.host = 'ppp' AND b.vlan IS NOT NULL
LEFT JOIN lan_configuration_onu l ON l.id = r.id_lan_configuration_onu
WHERE EXISTS (FROM working_project)
QUALIFY row_number() OVER (PARTITION BY r.plan ORDER BY r.id_reservation_onu, b.id) = 1
