WITH base AS (FROM project_onus QUALIFY pos = max(pos) OVER (PARTITION BY id)),
changes AS (
    SELECT reply_id AS id, if(json_type(reply, '$.name') = 'VARCHAR', reply ->> '$.name', NULL) AS name,
           try_cast((reply -> '$.latitude')::VARCHAR AS DOUBLE) AS latitude,
           try_cast((reply -> '$.longitude')::VARCHAR AS DOUBLE) AS longitude
    FROM calls WHERE method = 'POST' AND resource = 'onus' AND accepted AND reply_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY sent_at DESC, call_id DESC) = 1
)
SELECT coalesce(b.id, c.id) AS id, if(c.id IS NULL, b.name, c.name) AS name,
       if(c.id IS NULL, b.latitude, c.latitude) AS latitude, if(c.id IS NULL, b.longitude, c.longitude) AS longitude,
       b.ports[1].id AS first_port_id,
       CASE WHEN b.id IS NULL THEN 'INSERTED'
            WHEN c.id IS NOT NULL AND (b.name, b.latitude, b.longitude)
                IS DISTINCT FROM (c.name, c.latitude, c.longitude)
                THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS outcome
FROM base b FULL JOIN changes c ON c.id = b.id
