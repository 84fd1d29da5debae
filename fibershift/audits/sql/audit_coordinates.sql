SELECT source_table, id,
       CASE WHEN coalesce(latitude, '') = '' OR coalesce(longitude, '') = '' THEN 'MISSING'
            WHEN contains(latitude || longitude, ',') THEN 'DECIMAL_COMMA'
            WHEN NOT plain THEN 'NOT_PLAIN'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'OUT_OF_RANGE'
            ELSE 'ZERO' END AS problem,
       lat AS loaded_latitude, lon AS loaded_longitude
FROM positions
WHERE located IS NOT TRUE
