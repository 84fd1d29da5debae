SELECT id_reservation_onu, cto_id, splitter_no::INT AS splitter_no, port.id AS port_id, port.name AS port_name
FROM port_searches WHERE port IS NOT NULL
