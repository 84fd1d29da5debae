SELECT resource, ref,
       CASE WHEN bool_or(accepted) THEN 'DELIVERED'
            WHEN last(status ORDER BY sent_at, call_id) BETWEEN 400 AND 499 THEN 'REFUSED'
            ELSE 'RETRY' END AS state,
       count(*) AS attempts, last(call_id ORDER BY sent_at, call_id) AS last_call_id,
       last(status ORDER BY sent_at, call_id) AS last_status, min(sent_at) FILTER (accepted) AS delivered_at
FROM calls
WHERE method = 'POST' AND ref IS NOT NULL
GROUP BY resource, ref
