WITH recorded AS (
    FROM calls WHERE method = 'GET' AND resource = 'servicepackage' AND accepted
    QUALIFY row_number() OVER (PARTITION BY ref ORDER BY sent_at DESC, call_id DESC) = 1
)
SELECT id_reservation_onu, plan, f.id AS package_id
FROM subscriptions
LEFT JOIN recorded ON ref = plan
LEFT JOIN (FROM fetched_records WHERE envelope = 'content' AND record_no = 0) f USING (call_id)
