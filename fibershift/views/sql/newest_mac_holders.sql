SELECT max(id_reservation_onu) AS id_reservation_onu, mac FROM reservation_onu WHERE mac IS NOT NULL GROUP BY mac
