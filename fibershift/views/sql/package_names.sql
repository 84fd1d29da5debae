SELECT id_reservation_onu, plan, package_name FROM subscriptions
