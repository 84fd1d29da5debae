WITH slotted AS (
    SELECT *, floor(epoch_us(sent_at) / 300000000)::BIGINT AS slot, coalesce(status >= 500, true) AS has_failed
    FROM calls
),
down AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) AS stretch
    FROM slotted GROUP BY slot HAVING count(*) >= 5 AND avg(has_failed::INT) > 0.5
)
SELECT to_timestamp(min(slot) * 300) AS started_at, to_timestamp((max(slot) + 1) * 300) AS ended_at, count(*) AS calls,
       count(*) FILTER (has_failed) AS failed, count(*) FILTER (has_failed AND method = 'POST') AS failed_posts,
       count(DISTINCT run_id) AS runs
FROM slotted JOIN down USING (slot)
GROUP BY stretch
