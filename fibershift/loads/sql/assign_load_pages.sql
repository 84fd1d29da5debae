SELECT *, page_no * 100 AS page_offset, (count(*) OVER (PARTITION BY page_no))::INT AS page_rows
FROM (
    SELECT r.id_reservation_onu, a.id AS pppoe_id, row_number() OVER (ORDER BY r.id_reservation_onu, a.id) AS row_no,
           (row_no - 1) // 100 AS page_no
    FROM reservation_onu r JOIN usuarios u USING (id_usuarios)
    LEFT JOIN reservation_pppoe a ON a.id_usuario = u.id_usuarios
)
