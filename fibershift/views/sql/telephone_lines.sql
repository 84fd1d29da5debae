SELECT id_reservation_onu, line IS NOT NULL AS has_telephony, [tel_number1, tel_number2][line] AS tel_number,
       [tel_pwd1, tel_pwd2][line] AS tel_password
FROM subscriptions
