SELECT resource, ref, last(reply_id ORDER BY sent_at, call_id) AS target_id,
       last(call_id ORDER BY sent_at, call_id) AS call_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) AS accepted_posts, count(DISTINCT reply_id) AS distinct_ids
FROM calls
WHERE method = 'POST' AND accepted AND ref IS NOT NULL AND reply_id IS NOT NULL
GROUP BY resource, ref
