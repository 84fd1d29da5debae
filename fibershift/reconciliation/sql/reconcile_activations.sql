WITH due AS (
    SELECT contract, count(DISTINCT id_usuarios) AS n_users, count(*) AS n, count(*) FILTER (NOT ready) AS n_held
    FROM activations GROUP BY contract
),
tried AS (
    SELECT ref, count(*) AS n, count(*) FILTER (accepted) AS n_accepted,
           first(status ORDER BY sent_at DESC, call_id DESC) AS last_status
    FROM calls WHERE method = 'POST' AND resource = 'activity' GROUP BY ref
)
SELECT coalesce(d.contract, t.ref) AS contract, coalesce(n_users, 0) AS users, coalesce(d.n, 0) AS expected,
       coalesce(n_held, 0) AS held, coalesce(t.n, 0) AS attempts, coalesce(n_accepted, 0) AS accepted, last_status,
       CASE WHEN expected = 0 THEN 'UNKNOWN' WHEN accepted > expected THEN 'SURPLUS'
            WHEN accepted = expected THEN 'COMPLETE' WHEN accepted > 0 THEN 'PARTIAL'
            WHEN attempts > 0 THEN 'FAILED' ELSE 'NOT_SENT' END AS status
FROM due d FULL JOIN tried t ON t.ref IS NOT DISTINCT FROM d.contract
