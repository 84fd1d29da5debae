SELECT run_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS calls,
       count(*) FILTER (method = 'POST') AS posts, count(*) FILTER (method = 'POST' AND accepted) AS accepted_posts,
       count(*) - count(status) AS unanswered,
       count(*) FILTER (method = 'GET') - count(DISTINCT [resource, ref]) FILTER (method = 'GET') AS repeated_gets,
       coalesce(sum(latency_ms), 0)::BIGINT AS wait_ms,
       (SELECT p.resource FROM calls p WHERE p.run_id = c.run_id AND p.method = 'POST'
        GROUP BY p.resource ORDER BY count(*) DESC, p.resource LIMIT 1) AS main_resource
FROM calls c
GROUP BY run_id
