WITH recorded AS (
    FROM calls WHERE method = 'GET' AND resource = 'ctos' AND accepted
    QUALIFY row_number() OVER (PARTITION BY ref ORDER BY sent_at DESC, call_id DESC) = 1
),
answered AS (
    SELECT codigo, call_id,
           CASE WHEN call_id IS NULL THEN 0 WHEN json_type(reply) = 'ARRAY' THEN json_array_length(reply) END::INT
               AS records
    FROM (SELECT DISTINCT codigo FROM nap WHERE codigo IS NOT NULL) LEFT JOIN recorded ON ref = codigo
)
SELECT codigo, 'ctos?CTOName=' || replace(replace(url_encode(codigo), '%20', '+'), '~', '%7E') AS request_path,
       CASE WHEN records > 0 THEN 'FOUND' WHEN records = 0 THEN 'NOT_FOUND' ELSE 'UNREADABLE' END AS outcome,
       records, f.id AS cto_id
FROM answered LEFT JOIN (FROM fetched_records WHERE envelope = 'array' AND record_no = 0) f USING (call_id)
