SELECT row_number() OVER (ORDER BY u.id_usuarios, r.id_reservation_onu) AS row_no, u.id_usuarios, r.id_reservation_onu,
       u.n_cliente, r.mac
FROM usuarios u LEFT JOIN reservation_onu r ON r.id_usuarios = u.id_usuarios
ORDER BY row_no LIMIT 100 OFFSET 300
