SELECT o.pos AS onu_pos, p.id_reservation_onu, o.name AS onu_name, p.nap_code, p.splitter_code, p.port_number,
       CASE WHEN p.id_reservation_onu IS NULL THEN 'NO_SOURCE_PATH'
            WHEN c.splitters IS NULL THEN 'CTO_NOT_FOUND'
            WHEN s.id_reservation_onu IS NULL THEN 'SPLITTER_NOT_FOUND'
            WHEN s.found = 0 THEN 'PORT_NOT_FOUND'
            ELSE 'MATCHED' END AS status
FROM project_onus o
LEFT JOIN (FROM paths WHERE complete) p ON p.mac = o.name
LEFT JOIN first_ctos c ON c.name = p.nap_code
LEFT JOIN (SELECT id_reservation_onu, count(port) AS found FROM port_searches GROUP BY ALL) s
    ON s.id_reservation_onu = p.id_reservation_onu
