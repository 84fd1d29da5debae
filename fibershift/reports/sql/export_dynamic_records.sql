SELECT (row_number() OVER (ORDER BY min([call_id, record_no, field.id::BIGINT])))::INT AS column_no,
       field.key AS column_name, count(*) AS present, count(*) FILTER (field.type <> 'NULL') AS filled,
       bool_or(field.type IN ('ARRAY', 'OBJECT')) AS nested
FROM (FROM fetched_records WHERE resource = 'onus' AND envelope = 'array' AND json_type(record) = 'OBJECT'),
     json_each(record) field
GROUP BY field.key
