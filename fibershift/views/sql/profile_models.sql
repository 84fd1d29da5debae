SELECT id_reservation_onu, t.name AS model
FROM reservation_onu r LEFT JOIN onu_profile p ON p.id = r.id_onu_profile
LEFT JOIN onu_type t ON t.id = p.id_onu_profile_type
