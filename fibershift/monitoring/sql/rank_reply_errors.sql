WITH errors AS (
    SELECT *,
           if(json_type(reply, '$.message') = 'VARCHAR', regexp_replace(reply ->> '$.message', '\d+', '#', 'g'), NULL)
               AS pattern,
           EXISTS (FROM calls a WHERE a.method = 'POST' AND a.accepted AND a.resource = c.resource AND a.ref = c.ref)
               AS delivered
    FROM calls c WHERE method = 'POST' AND NOT accepted
)
SELECT resource, status, pattern, count(*) AS errors, count(DISTINCT ref) AS refs,
       count(DISTINCT ref) FILTER (NOT delivered) AS open_refs, min(call_id) AS first_call_id,
       (rank() OVER (PARTITION BY resource ORDER BY count(*) DESC))::INT AS error_rank
FROM errors
GROUP BY resource, status, pattern
