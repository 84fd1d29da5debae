SELECT min(id_nap) AS id_nap, codigo, row_number() OVER (ORDER BY min(id_nap)) AS row_no
FROM nap GROUP BY codigo ORDER BY row_no LIMIT 100
