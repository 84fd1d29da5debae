WITH failed AS (
    SELECT o.pos AS onu_pos, p.id_reservation_onu, p.nap_code, p.splitter_code, p.port_number, c.id AS cto_id,
           c.pos AS cto_pos,
           CASE WHEN c.splitters IS NULL THEN 'CTO_NOT_FOUND'
                WHEN s.found IS NULL THEN 'SPLITTER_NOT_FOUND'
                WHEN s.found = 0 THEN 'PORT_NOT_FOUND' END AS status
    FROM project_onus o
    JOIN paths p ON p.mac = o.name AND p.complete
    LEFT JOIN first_ctos c ON c.name = p.nap_code
    LEFT JOIN (SELECT id_reservation_onu, count(port) AS found FROM port_searches GROUP BY ALL) s
        ON s.id_reservation_onu = p.id_reservation_onu
),
things AS (
    SELECT cto_pos, 'SPLITTER_NOT_FOUND' AS status, item.name AS splitter_code, splitter_no, NULL AS port_no,
           NULL AS port_id, item.name AS found_name
    FROM cto_splitters
    UNION ALL
    SELECT cto_pos, 'PORT_NOT_FOUND', item.name, splitter_no, port_no, port.id, port.name
    FROM (SELECT *, generate_subscripts(item.ports, 1) AS port_no, unnest(item.ports) AS port FROM cto_splitters)
)
SELECT onu_pos, id_reservation_onu, f.status,
       CASE f.status WHEN 'CTO_NOT_FOUND' THEN nap_code WHEN 'SPLITTER_NOT_FOUND' THEN f.splitter_code
                     ELSE 'output port ' || port_number END AS sought,
       cto_id, splitter_no::INT AS splitter_no, port_no::INT AS port_no, port_id, found_name
FROM failed f
LEFT JOIN things t ON t.cto_pos = f.cto_pos AND t.status = f.status
    AND (f.status = 'SPLITTER_NOT_FOUND' OR t.splitter_code = f.splitter_code)
WHERE f.status IS NOT NULL
