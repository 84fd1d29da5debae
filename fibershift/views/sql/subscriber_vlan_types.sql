SELECT DISTINCT id_reservation_onu, v.id AS id_lan2lan,
       CASE WHEN capitals = 'GESTION' THEN 'MANAGEMENT' WHEN capitals = 'VOIP' THEN 'TELEPHONY'
            WHEN contains(capitals, 'INTERNET') THEN 'INTERNET' ELSE 'DATA' END AS service_type
FROM reservation_onu
JOIN bridge b USING (id_onu_profile)
JOIN (SELECT *, translate(nombre, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals FROM vlan) v
    ON v.vlan = b.vlan
