SELECT min(id_nap) AS id_nap, codigo AS name, 201 AS status, 'ACCEPTED' AS outcome
FROM nap
WHERE NOT EXISTS (FROM project_ctos c WHERE c.name IS NOT DISTINCT FROM codigo) AND EXISTS (FROM working_project)
GROUP BY codigo
