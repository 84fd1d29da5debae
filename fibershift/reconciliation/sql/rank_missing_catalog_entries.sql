WITH lacking(category, value, id_reservation_onu) AS (
    SELECT 'MODEL', t.name, id_reservation_onu FROM reservation_onu JOIN onu_type t ON t.id = id_onu_type
    WHERE NOT EXISTS (FROM target_onu_types m WHERE m.model = t.name)
    UNION
    SELECT 'OLT', r.olt_ip, id_reservation_onu FROM subscriptions r
    WHERE NOT EXISTS (FROM target_olts o WHERE o.ip_address = r.olt_ip)
    UNION
    SELECT 'PACKAGE', package_name, id_reservation_onu FROM subscriptions
    WHERE NOT EXISTS (FROM target_packages p WHERE p.name = package_name)
    UNION
    SELECT 'VLAN', b.vlan::VARCHAR, id_reservation_onu FROM reservation_onu JOIN bridge b USING (id_onu_profile)
    WHERE b.host = 'ppp' AND NOT EXISTS (FROM target_vlans v WHERE v.vid = b.vlan)
)
SELECT category, value, count(*) AS reservations,
       (rank() OVER (PARTITION BY category ORDER BY count(*) DESC))::INT AS priority
FROM lacking WHERE value IS NOT NULL
GROUP BY category, value
