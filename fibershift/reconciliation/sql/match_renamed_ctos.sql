WITH keyed AS (
    SELECT text, lower(array_to_string(regexp_extract_all(text, '[\pL0-9]+'), ' ')) AS match_key,
           EXISTS (FROM nap WHERE codigo = text) AS is_code, (SELECT id FROM first_ctos WHERE name = text) AS cto_id
    FROM (SELECT codigo AS text FROM nap UNION SELECT name FROM project_ctos)
)
SELECT code.text AS codigo, cto.text AS cto_name, match_key, cto.cto_id, cto.is_code AS name_taken,
       count(*) OVER (PARTITION BY code.text) AS candidates
FROM keyed code JOIN keyed cto USING (match_key)
WHERE code.cto_id IS NULL AND cto.cto_id IS NOT NULL AND match_key <> ''
