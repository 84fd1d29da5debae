SELECT id AS dmz_id, id_reservation_onu, mac, ipaddr
FROM reservation_onu LEFT JOIN dmz_configuration USING (id_reservation_onu)
WHERE ipaddr IS NOT NULL
