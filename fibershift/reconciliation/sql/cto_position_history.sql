WITH sightings AS (
    SELECT id AS cto_id, sent_at, call_id, record_no,
           if(json_type(record, '$.name') = 'VARCHAR', record ->> '$.name', NULL) AS name,
           try_cast((record -> '$.latitude')::VARCHAR AS DOUBLE) AS latitude,
           try_cast((record -> '$.longitude')::VARCHAR AS DOUBLE) AS longitude
    FROM fetched_records WHERE resource = 'ctos' AND envelope = 'array' AND id IS NOT NULL
),
marked AS (
    SELECT *, (name, latitude, longitude) IS DISTINCT FROM
              lag((name, latitude, longitude)) OVER (PARTITION BY cto_id ORDER BY sent_at, call_id, record_no)
                  AS changed
    FROM sightings
),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY cto_id ORDER BY sent_at, call_id, record_no))::INT AS version
    FROM marked
)
SELECT cto_id, version, name, latitude, longitude, min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER (PARTITION BY cto_id ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY cto_id, version, name, latitude, longitude
