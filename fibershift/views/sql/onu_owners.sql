SELECT pos, name, nullif(count(mac), 0) AS reservations, min(id_reservation_onu) AS first_reservation
FROM project_onus LEFT JOIN reservation_onu ON mac = name GROUP BY pos, name
