SELECT row_number() OVER (ORDER BY pos) AS row_no, pos, id, name,
       (SELECT count(*) FROM reservation_onu WHERE mac = name) AS reservations
FROM project_onus
ORDER BY row_no LIMIT 100 OFFSET 200
