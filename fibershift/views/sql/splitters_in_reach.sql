SELECT id_nap, s.id_armario AS id_armarios, id_splitter, s.codigo AS splitter_code, outlets
FROM nap JOIN nap_splitters USING (id_nap) JOIN splitter s USING (id_splitter)
