SELECT id_reservation_onu,
       CASE WHEN cross_port_id IS NULL THEN 'cross_port' WHEN p.id_troncales_nap IS NULL THEN 'troncales_nap'
            WHEN p.id_nap_salidas IS NULL THEN 'nap_salidas' WHEN p.id_nap IS NULL THEN 'nap' END AS nap_break,
       CASE nap_break WHEN 'cross_port' THEN id_cross_port WHEN 'troncales_nap' THEN c.id_troncales_nap
                      WHEN 'nap_salidas' THEN t.id_nap_salidas WHEN 'nap' THEN o.id_nap END AS nap_missing_id,
       CASE WHEN cross_port_id IS NULL THEN 'cross_port' WHEN so.id_splitter_salidas IS NULL THEN 'splitter_salidas'
            WHEN p.id_splitter IS NULL THEN 'splitter' END AS splitter_break,
       CASE splitter_break WHEN 'cross_port' THEN id_cross_port WHEN 'splitter_salidas' THEN c.id_splitter_salidas
                           WHEN 'splitter' THEN so.id_splitter END AS splitter_missing_id
FROM paths p
LEFT JOIN cross_port c USING (id_cross_port)
LEFT JOIN troncales_nap t ON t.id_troncales_nap = p.id_troncales_nap
LEFT JOIN nap_salidas o ON o.id_nap_salidas = p.id_nap_salidas
LEFT JOIN splitter_salidas so ON so.id_splitter_salidas = c.id_splitter_salidas
WHERE id_cross_port > 0 AND NOT complete
