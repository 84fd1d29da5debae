WITH documents(section, ready) AS (
    SELECT 'OLTs_ONUs', true FROM olt
    UNION ALL
    SELECT 'CTOs', true FROM nap GROUP BY codigo
    UNION ALL
    SELECT 'ONUs', EXISTS (FROM onu_type t JOIN target_onu_types m ON m.model = t.name WHERE t.id = p.id_onu_type)
    FROM project_ctos c JOIN paths p ON p.nap_code = c.name
    UNION ALL
    SELECT 'FIBERs', EXISTS (FROM port_searches m WHERE m.mac = o.name AND m.port IS NOT NULL) FROM project_onus o
    UNION ALL
    SELECT 'VLAN', true FROM vlan
    UNION ALL
    SELECT 'SERVICO_INTERNET',
           EXISTS (FROM target_vlans v WHERE v.vid = b.vlan) OR EXISTS (FROM vlan v WHERE v.vlan = b.vlan)
    FROM subscriptions r JOIN bridge b ON b.id_onu_profile = r.id_onu_profile AND b.host = 'ppp' AND b.vlan IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.plan ORDER BY r.id_reservation_onu, b.id) = 1
    UNION ALL
    SELECT 'SERVICO_PACOTE', EXISTS (FROM target_vlans WHERE service_type = 'MANAGEMENT') FROM target_services
    UNION ALL
    SELECT 'CENTRAL_ATIVACAO',
           EXISTS (FROM target_olts o WHERE o.ip_address = r.olt_ip)
           AND EXISTS (FROM target_services s WHERE s.id = p.internet_service_id)
    FROM subscriptions r
    JOIN usuarios u ON u.id_usuarios = r.id_usuarios
    LEFT JOIN reservation_pppoe a ON a.id_usuario = u.id_usuarios
    LEFT JOIN (FROM target_packages QUALIFY pos = min(pos) OVER (PARTITION BY name)) p ON p.name = r.package_name
),
sections(section, mode) AS (
    VALUES ('OLTs_ONUs', 'olt'), ('CTOs', 'cto'), ('ONUs', 'onu'), ('FIBERs', 'fibra'), ('VLAN', 'servico'),
           ('SERVICO_INTERNET', 'servico'), ('SERVICO_PACOTE', 'pacote'), ('CENTRAL_ATIVACAO', 'ativacao')
)
SELECT section, mode, w.id AS project_id, count(*) FILTER (ready) AS sent, count(*) FILTER (NOT ready) AS held
FROM working_project w, sections LEFT JOIN documents USING (section)
GROUP BY ALL
UNION ALL
SELECT 'WARNING', NULL, NULL, 0, 0 WHERE NOT EXISTS (FROM working_project)
