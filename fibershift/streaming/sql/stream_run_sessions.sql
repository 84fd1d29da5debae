WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY run_id ORDER BY sent_at) + INTERVAL 5 MINUTES AS starts
    FROM calls
)
SELECT run_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS calls,
       count(*) FILTER (method = 'POST' AND accepted) AS accepted_posts
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY run_id ORDER BY sent_at) AS session_no FROM marked)
GROUP BY run_id, session_no
