WITH sides AS (
    SELECT name, coalesce(naps, 0) AS source_rows, coalesce(ids, 0) AS target_ids, id_nap
    FROM (SELECT codigo AS name, count(*) AS naps, min(id_nap) AS id_nap FROM nap GROUP BY codigo)
    FULL JOIN (SELECT name, count(DISTINCT id) AS ids FROM project_ctos GROUP BY name) USING (name)
    WHERE name IS NOT NULL
)
SELECT sides.*, c.id AS cto_id,
       CASE WHEN c.id IS NULL THEN 'MISSING'
            WHEN id_nap IS NULL THEN 'UNKNOWN'
            WHEN target_ids > 1 THEN 'DOUBLED'
            WHEN greatest(abs(coalesce(c.latitude, 0) - lat), abs(coalesce(c.longitude, 0) - lon)) > 0.0000005
                THEN 'MOVED'
            ELSE 'SAME' END AS status
FROM sides LEFT JOIN first_ctos c USING (name) LEFT JOIN nap_points USING (id_nap)
