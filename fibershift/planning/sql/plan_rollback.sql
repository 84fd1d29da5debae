SELECT run_id,
       list_position(['activity', 'servicepackage', 'internet-service', 'olt', 'vlan', 'fibers', 'onus', 'ctos'],
                     resource) AS step,
       resource, reply_id AS target_id, ref,
       count(DISTINCT run_id) OVER (PARTITION BY resource, reply_id) > 1 AS reused
FROM calls
WHERE method = 'POST' AND accepted AND reply_id IS NOT NULL AND step IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource, reply_id ORDER BY sent_at, call_id) = 1
