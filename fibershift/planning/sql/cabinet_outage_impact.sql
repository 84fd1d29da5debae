WITH dependants AS (SELECT id_armarios AS cabinet, * FROM paths UNION SELECT id_armario, * FROM paths)
SELECT a.id AS id_armarios, a.descripcion, count(cabinet) AS reservations, count(DISTINCT id_usuarios) AS users,
       count(DISTINCT id_nap) AS naps,
       count(*) FILTER (tel_number1 NOT IN ('', '0') OR tel_number2 NOT IN ('', '0')) AS phone_onus,
       rank() OVER (ORDER BY count(cabinet) DESC) AS impact_rank
FROM armarios a LEFT JOIN dependants ON cabinet = a.id
GROUP BY a.id, a.descripcion
