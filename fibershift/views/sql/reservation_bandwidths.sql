SELECT id_reservation_onu, b.id AS bridge_id, bw_up, bw_down
FROM reservation_onu LEFT JOIN (FROM bridge WHERE host = 'ppp') b USING (id_onu_profile)
