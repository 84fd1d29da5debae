WITH documents(resource, ref) AS (
    SELECT 'olt', ip FROM olt
    UNION ALL
    SELECT DISTINCT 'ctos', codigo FROM nap
    UNION ALL
    SELECT 'onus', coalesce(p.mac, '')
    FROM project_ctos c JOIN paths p ON p.nap_code = c.name
    WHERE EXISTS (FROM onu_type t JOIN target_onu_types m ON m.model = t.name WHERE t.id = p.id_onu_type)
    UNION ALL
    SELECT 'fibers', name FROM project_onus WHERE name IN (SELECT mac FROM port_searches WHERE port IS NOT NULL)
    UNION ALL
    SELECT 'vlan', v.vlan::VARCHAR FROM vlan v
    UNION ALL
    SELECT 'internet-service', plan
    FROM (
        SELECT r.plan, b.vlan AS tag
        FROM subscriptions r
        JOIN bridge b ON b.id_onu_profile = r.id_onu_profile AND b.host = 'ppp' AND b.vlan IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY r.plan ORDER BY r.id_reservation_onu, b.id) = 1
    )
    WHERE tag IN (SELECT vid FROM target_vlans UNION SELECT v.vlan FROM vlan v)
    UNION ALL
    SELECT 'servicepackage', name FROM target_services
    WHERE EXISTS (FROM target_vlans WHERE service_type = 'MANAGEMENT')
    UNION ALL
    SELECT 'activity', contract FROM activations WHERE ready
)
SELECT resource, ref, count(*) AS posts, count(*) FILTER (ref <> '') AS accepted
FROM documents
WHERE EXISTS (FROM working_project)
GROUP BY resource, ref
