SELECT p.id_reservation_onu,
       CASE WHEN p.id_nap IS NULL THEN 'NO_NAP' WHEN c.id IS NULL THEN 'CTO_NOT_LOADED'
            WHEN m.type_id IS NULL THEN 'UNKNOWN_MODEL' ELSE 'READY' END AS status,
       c.id AS cto_id, m.type_id, coalesce(p.mac, '') AS name, u.direccion AS address, lat AS latitude, lon AS longitude
FROM paths p
JOIN reservation_points USING (id_reservation_onu)
LEFT JOIN first_ctos c ON c.name = p.nap_code
LEFT JOIN onu_type t ON t.id = p.id_onu_type
LEFT JOIN (SELECT model, arg_min(id, pos) AS type_id FROM target_onu_types GROUP BY model) m ON m.model = t.name
LEFT JOIN usuarios u ON u.id_usuarios = p.id_usuarios
