WITH wanted AS (
    FROM (SELECT mac, min(id_reservation_onu) AS id_reservation_onu FROM reservation_onu WHERE mac <> '' GROUP BY mac)
    JOIN reservation_points USING (id_reservation_onu)
),
held AS (
    SELECT *, if(pos = min(pos) OVER (PARTITION BY name), name, NULL) AS pairs_with
    FROM (FROM project_onus QUALIFY pos = min(pos) OVER (PARTITION BY id))
)
SELECT id_reservation_onu, id AS onu_id, coalesce(mac, name) AS name,
       CASE WHEN id IS NULL THEN 'CREATE'
            WHEN mac IS NULL AND held.name IN (SELECT mac FROM wanted) THEN 'DELETE_COPY'
            WHEN mac IS NULL THEN 'DELETE_UNKNOWN'
            WHEN greatest(abs(coalesce(held.latitude, 0) - lat), abs(coalesce(held.longitude, 0) - lon)) > 0.0000005
                THEN 'UPDATE'
            ELSE 'KEEP' END AS action,
       lat AS latitude, lon AS longitude
FROM wanted FULL JOIN held ON pairs_with = mac
