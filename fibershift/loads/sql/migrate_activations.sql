SELECT r.id_reservation_onu, a.id AS pppoe_id, u.n_cliente AS contract, o.id AS olt_id,
       left(concat(u.nombre, ' ', u.apellido), 30) AS onu_description, r.package_name, p.id AS service_package_id,
       s.bridge_service.enabled IS NOT TRUE AS is_router,
       if(is_router, a.username, NULL) AS pppoe_user, if(is_router, a.password, NULL) AS pppoe_password,
       if(is_router, r.wifi_ssid, NULL) AS ssid_2g, if(is_router, concat(r.wifi_ssid, '_5G'), NULL) AS ssid_5g,
       if(is_router, r.wifi_password, NULL) AS wifi_password,
       [r.tel_number1, r.tel_number2][line] AS tel_number, [r.tel_pwd1, r.tel_pwd2][line] AS tel_password,
       o.id IS NOT NULL AND s.id IS NOT NULL AS ready
FROM subscriptions r
JOIN usuarios u ON u.id_usuarios = r.id_usuarios
LEFT JOIN reservation_pppoe a ON a.id_usuario = u.id_usuarios
LEFT JOIN (FROM target_olts QUALIFY pos = min(pos) OVER (PARTITION BY ip_address)) o ON o.ip_address = r.olt_ip
LEFT JOIN (FROM target_packages QUALIFY pos = min(pos) OVER (PARTITION BY name)) p ON p.name = r.package_name
LEFT JOIN (FROM target_services QUALIFY pos = min(pos) OVER (PARTITION BY id)) s ON s.id = p.internet_service_id
WHERE EXISTS (FROM working_project)
