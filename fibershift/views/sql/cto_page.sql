SELECT pos, id, name, row_number() OVER (ORDER BY pos) AS row_no FROM project_ctos ORDER BY pos LIMIT 100
