SELECT resource, ref, reply_id AS surplus_id,
       first_value(reply_id) OVER (PARTITION BY resource, ref, content ORDER BY sent_at DESC, call_id DESC) AS kept_id,
       call_id, sent_at
FROM (
    SELECT *, regexp_replace(request, '"(createdDate|fingerprint)"\s*:\s*(null|"[^"]*")', '', 'g') AS content FROM calls
)
WHERE method = 'POST' AND resource <> 'activity' AND accepted AND ref IS NOT NULL AND reply_id IS NOT NULL
    AND request IS NOT NULL
QUALIFY surplus_id <> kept_id
    AND row_number() OVER (PARTITION BY resource, ref, content, reply_id ORDER BY sent_at DESC, call_id DESC) = 1
