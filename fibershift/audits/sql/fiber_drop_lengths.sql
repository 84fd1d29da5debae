SELECT *, median(length_m) OVER (PARTITION BY id_nap) AS nap_median_m, length_m > 5 * nap_median_m AS suspect
FROM (
    SELECT id_reservation_onu, id_nap,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(n.lat - r.lat) / 2) ^ 2
               + cos(radians(r.lat)) * cos(radians(n.lat)) * sin(radians(n.lon - r.lon) / 2) ^ 2))) AS length_m
    FROM paths JOIN reservation_points r USING (id_reservation_onu) JOIN nap_points n USING (id_nap)
    WHERE r.located AND n.located
)
