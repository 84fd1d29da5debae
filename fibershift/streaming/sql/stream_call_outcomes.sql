SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, method, resource, count(*) AS calls,
       count(*) FILTER (accepted) AS accepted, count(*) FILTER (status BETWEEN 400 AND 499) AS refused,
       count(*) FILTER (NOT accepted) - refused AS failed, max(latency_ms) AS max_latency_ms
FROM calls
GROUP BY hour_start, method, resource
