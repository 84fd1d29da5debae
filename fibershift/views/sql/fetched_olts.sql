SELECT call_id, record_no::INT AS record_no, id, record ->> '$.ipAddress' AS ip_address
FROM fetched_records WHERE resource = 'olt' AND envelope = 'content'
