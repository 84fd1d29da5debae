SELECT id_reservation_onu, id_cross_port FROM reservation_onu WHERE id_cross_port > 0
