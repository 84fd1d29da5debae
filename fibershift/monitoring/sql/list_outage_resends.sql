WITH during_outages AS (
    SELECT *, coalesce(status >= 500, true) AS has_failed
    FROM calls
    WINDOW slot AS (PARTITION BY floor(epoch_us(sent_at) / 300000000))
    QUALIFY count(*) OVER slot >= 5 AND avg(has_failed::INT) OVER slot > 0.5
)
SELECT resource, ref, count(*) AS failed_posts, last(call_id ORDER BY sent_at, call_id) AS last_call_id
FROM during_outages ANTI JOIN (FROM calls WHERE method = 'POST' AND accepted) USING (resource, ref)
WHERE method = 'POST' AND has_failed AND ref IS NOT NULL
GROUP BY resource, ref
