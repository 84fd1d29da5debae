SELECT pos, name, coalesce(to_json(splitters)::VARCHAR, 'null') AS splitters FROM project_ctos
