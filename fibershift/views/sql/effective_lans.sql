SELECT id, coalesce(local_ip, '192.168.1.1') AS local_ip, subnetmask,
       coalesce(dhcp_iprange_start, '192.168.1.2') AS dhcp_iprange_start,
       coalesce(dhcp_iprange_end, '192.168.1.254') AS dhcp_iprange_end
FROM lan_configuration_onu
