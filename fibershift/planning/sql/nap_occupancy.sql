SELECT n.id_nap, n.codigo, count(DISTINCT o.id_nap_salidas) AS outlets, count(DISTINCT t.id_nap_salidas) AS fed,
       count(DISTINCT p.id_nap_salidas) AS taken, outlets - taken AS free, count(p.id_reservation_onu) AS reservations,
       taken / nullif(outlets, 0) AS occupancy
FROM nap n
LEFT JOIN nap_salidas o ON o.id_nap = n.id_nap
LEFT JOIN troncales_nap t ON t.id_nap_salidas = o.id_nap_salidas
LEFT JOIN paths p ON p.id_troncales_nap = t.id_troncales_nap
GROUP BY n.id_nap, n.codigo
