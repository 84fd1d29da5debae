SELECT n.id_nap, n.codigo, k.id_nap AS kept_id_nap,
       (SELECT count(*) FROM paths p WHERE p.id_nap = n.id_nap) AS reservations,
       (SELECT count(*) FROM feeds f
        WHERE f.id_nap = n.id_nap
            AND f.id_armarios NOT IN (SELECT g.id_armarios FROM feeds g WHERE g.id_nap = k.id_nap))
           AS lost_cabinets,
       n.latitude IS NOT DISTINCT FROM k.latitude AND n.longitude IS NOT DISTINCT FROM k.longitude AS same_position
FROM (SELECT *, min(id_nap) OVER (PARTITION BY codigo) AS kept FROM nap) n
JOIN nap k ON k.id_nap = n.kept AND k.id_nap <> n.id_nap
