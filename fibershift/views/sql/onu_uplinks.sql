SELECT pos, ports[1].id AS port_id, ports[1].name AS port_name FROM project_onus
