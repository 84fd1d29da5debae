SELECT ['CITY_OLT', 'CITY', 'OLT', 'ALL'][grouping(id_ciudad, id_olt) + 1] AS level, id_ciudad, id_olt,
       count(*) AS reservations, count(id_nap) AS with_nap, count(*) FILTER (has_cto) AS cto_loaded,
       count(*) FILTER (has_cto AND has_onu) AS onu_loaded, onu_loaded / nullif(reservations, 0) AS done_share
FROM (
    SELECT *, nap_code IN (SELECT name FROM project_ctos) AS has_cto, mac IN (SELECT name FROM project_onus) AS has_onu
    FROM paths LEFT JOIN usuarios USING (id_usuarios)
)
GROUP BY CUBE (id_ciudad, id_olt)
