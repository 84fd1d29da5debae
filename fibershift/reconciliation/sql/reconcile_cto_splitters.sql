WITH compared AS (
    SELECT name AS cto_name, pos AS cto_pos, min(id_nap) AS id_nap
    FROM first_ctos JOIN nap ON codigo = name GROUP BY ALL
),
expected AS (
    SELECT cto_name, coalesce(codigo, '') AS splitter_name, count(*) AS splitters,
           sum(if(outlets < 0, 0, outlets + 1))::BIGINT AS ports
    FROM compared JOIN nap_splitters USING (id_nap) GROUP BY ALL
),
found AS (
    SELECT cto_name, coalesce(item.name, '') AS splitter_name, count(*) AS splitters,
           sum(len(item.ports))::BIGINT AS ports
    FROM compared JOIN cto_splitters USING (cto_pos, cto_name) GROUP BY ALL
)
SELECT cto_name, splitter_name, coalesce(e.splitters, 0) AS expected_splitters,
       coalesce(f.splitters, 0) AS found_splitters,
       coalesce(e.ports, 0) AS expected_ports, coalesce(f.ports, 0) AS found_ports,
       CASE WHEN f.splitters IS NULL THEN 'MISSING' WHEN e.splitters IS NULL THEN 'EXTRA' ELSE 'CHANGED' END
           AS difference
FROM expected e FULL JOIN found f USING (cto_name, splitter_name)
WHERE expected_splitters <> found_splitters OR expected_ports <> found_ports
