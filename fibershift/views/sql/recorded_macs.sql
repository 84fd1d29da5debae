SELECT id_reservation_onu, mac FROM reservation_onu WHERE mac IS NOT NULL
