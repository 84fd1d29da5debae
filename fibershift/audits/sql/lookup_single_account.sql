SELECT r.id_reservation_onu, count(a.id) AS accounts, accounts > 0 AS has_account,
       CASE accounts WHEN 0 THEN 'NONE' WHEN 1 THEN 'ONE' ELSE 'SEVERAL' END AS verdict,
       if(accounts = 1, min(a.username), NULL) AS username
FROM reservation_onu r LEFT JOIN reservation_pppoe a ON a.id_usuario = r.id_usuarios
GROUP BY r.id_reservation_onu
