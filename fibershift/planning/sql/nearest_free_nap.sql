WITH free AS (
    SELECT id_nap, count(*) AS free_outlets FROM nap_salidas ANTI JOIN paths USING (id_nap_salidas) GROUP BY id_nap
),
pairs AS (
    SELECT id_reservation_onu, id_nap, free_outlets,
           floor(0.5 + 2 * 6371000 * asin(sqrt(least(1, sin(radians(n.lat - r.lat) / 2) ^ 2
               + cos(radians(r.lat)) * cos(radians(n.lat)) * sin(radians(n.lon - r.lon) / 2) ^ 2))))::INT AS distance_m
    FROM reservation_onu JOIN reservation_points r USING (id_reservation_onu), nap_points n JOIN free USING (id_nap)
    WHERE coalesce(id_cross_port, 0) <= 0 AND r.located AND n.located
)
SELECT id_reservation_onu,
       (row_number() OVER (PARTITION BY id_reservation_onu ORDER BY distance_m, id_nap))::INT AS choice,
       id_nap, distance_m, free_outlets
FROM pairs WHERE distance_m <= 300
QUALIFY choice <= 3
