SELECT id_reservation_onu, lat AS latitude, lon AS longitude FROM reservation_points
