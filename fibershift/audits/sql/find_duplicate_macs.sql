SELECT upper(bare) AS mac_key, count(*) AS reservations, count(DISTINCT mac) AS spellings,
       count(DISTINCT id_usuarios) AS users, min(id_reservation_onu) AS first_reservation,
       max(id_reservation_onu) AS last_reservation
FROM (SELECT *, regexp_replace(mac, '[:. -]', '', 'g') AS bare FROM reservation_onu)
WHERE regexp_full_match(bare, '[0-9A-Fa-f]{12}')
GROUP BY mac_key HAVING count(*) > 1
