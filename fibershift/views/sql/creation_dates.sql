SELECT min(id_nap) AS id_nap, '2024-03-18-12-00-00' AS log_stamp, '2024-03-18T12:00:00.000Z' AS created_date
FROM nap GROUP BY codigo
