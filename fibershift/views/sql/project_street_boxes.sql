SELECT pos, id, name, latitude, longitude FROM project_ctos
