SELECT call_id, record_no::INT AS record_no, resource, envelope, id,
       coalesce(record ->> '$.name', record ->> '$.model', record ->> '$.ipAddress', record ->> '$.vid') AS label
FROM fetched_records
