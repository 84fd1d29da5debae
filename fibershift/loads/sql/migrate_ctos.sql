SELECT n.id_nap, n.codigo AS name, n.comentario AS note, lat AS latitude, lon AS longitude,
       '2024-03-18T12:00:00.000Z' AS created_date, s.* EXCLUDE (id_nap)
FROM nap n
JOIN nap_points USING (id_nap)
LEFT JOIN (
    SELECT id_nap, id_splitter, (row_number() OVER (PARTITION BY id_nap ORDER BY id_splitter))::INT AS splitter_no,
           coalesce(codigo, '') AS splitter_name, 'SPLITTER_1X' || outlets AS splitter_type,
           if(outlets = 2, 'BALANCING_50x50', NULL) AS balancing,
           if(outlets < 0, '', array_to_string(['input 0'] || ['output ' || i FOR i IN range(1, outlets + 1)], ','))
               AS port_names
    FROM nap_splitters
) s ON s.id_nap = n.id_nap
WHERE n.id_nap IN (SELECT min(id_nap) FROM nap GROUP BY codigo) AND EXISTS (FROM working_project)
