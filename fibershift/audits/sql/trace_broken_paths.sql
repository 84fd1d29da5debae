SELECT r.id_reservation_onu, r.mac, coalesce(r.id_cross_port, 0) <= 0 AS unwired,
       CASE WHEN c.id_cross_port IS NULL THEN 'cross_port' WHEN t.id_troncales_nap IS NULL THEN 'troncales_nap'
            WHEN o.id_nap_salidas IS NULL THEN 'nap_salidas' WHEN n.id_nap IS NULL THEN 'nap' END AS nap_break,
       CASE nap_break WHEN 'cross_port' THEN r.id_cross_port WHEN 'troncales_nap' THEN c.id_troncales_nap
                      WHEN 'nap_salidas' THEN t.id_nap_salidas WHEN 'nap' THEN o.id_nap END AS nap_missing_id,
       CASE WHEN c.id_cross_port IS NULL THEN 'cross_port' WHEN so.id_splitter_salidas IS NULL THEN 'splitter_salidas'
            WHEN s.id_splitter IS NULL THEN 'splitter' END AS splitter_break,
       CASE splitter_break WHEN 'cross_port' THEN r.id_cross_port WHEN 'splitter_salidas' THEN c.id_splitter_salidas
                           WHEN 'splitter' THEN so.id_splitter END AS splitter_missing_id
FROM reservation_onu r
LEFT JOIN cross_port c ON c.id_cross_port = r.id_cross_port
LEFT JOIN troncales_nap t ON t.id_troncales_nap = c.id_troncales_nap
LEFT JOIN nap_salidas o ON o.id_nap_salidas = t.id_nap_salidas
LEFT JOIN nap n ON n.id_nap = o.id_nap
LEFT JOIN splitter_salidas so ON so.id_splitter_salidas = c.id_splitter_salidas
LEFT JOIN splitter s ON s.id_splitter = so.id_splitter
WHERE n.id_nap IS NULL OR s.id_splitter IS NULL
