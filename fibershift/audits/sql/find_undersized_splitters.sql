SELECT id_splitter, codigo AS splitter_code, coalesce(salidas, 2) AS outlets, count(*) AS stranded,
       max(nap_outlet) AS outlets_needed
FROM paths JOIN splitter USING (id_splitter)
WHERE complete AND nap_outlet > outlets
GROUP BY ALL
