SELECT DISTINCT id_reservation_onu, v.id AS id_lan2lan,
       regexp_replace(coalesce(v.nombre, ''), '[0-9 @.;"-]', '', 'g') AS name
FROM reservation_onu JOIN bridge b USING (id_onu_profile) JOIN vlan v ON v.vlan = b.vlan
