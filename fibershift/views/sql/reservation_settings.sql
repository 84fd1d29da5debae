SELECT r.id_reservation_onu, plan, olt_ip, local_ip
FROM subscriptions r LEFT JOIN lan_configuration_onu ON id = id_lan_configuration_onu
