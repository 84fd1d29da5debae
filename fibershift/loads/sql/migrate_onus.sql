SELECT c.pos AS cto_pos, p.id_reservation_onu, coalesce(p.mac, '') AS name, p.mac AS mac_address,
       u.direccion AS address, lat AS latitude, lon AS longitude, m.type_id, '2024-03-18T12:00:00.000Z' AS created_date
FROM paths p
JOIN reservation_points USING (id_reservation_onu)
JOIN project_ctos c ON c.name = p.nap_code
JOIN onu_type t ON t.id = p.id_onu_type
JOIN (SELECT model, arg_min(id, pos) AS type_id FROM target_onu_types GROUP BY model) m ON m.model = t.name
LEFT JOIN usuarios u ON u.id_usuarios = p.id_usuarios
