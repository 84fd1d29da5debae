SELECT * FROM nap WHERE id_nap IN (SELECT min(id_nap) FROM nap GROUP BY codigo)
