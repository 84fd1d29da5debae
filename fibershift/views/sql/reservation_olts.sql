SELECT id_reservation_onu, r.olt_ip, (SELECT arg_min(id, pos) FROM target_olts WHERE ip_address = r.olt_ip) AS olt_id
FROM subscriptions r
