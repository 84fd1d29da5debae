SELECT id_reservation_onu, t.name AS model, type_id, if(type_id IS NULL, 'UNKNOWN_MODEL', 'READY') AS status
FROM reservation_onu
LEFT JOIN onu_type t ON t.id = id_onu_type
LEFT JOIN (SELECT model, arg_min(id, pos) AS type_id FROM target_onu_types GROUP BY model) m ON m.model = t.name
