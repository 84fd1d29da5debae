WITH expected AS (
    SELECT o.id AS onu_id, m.port.id AS input_id, o.ports[1].id AS output_id
    FROM project_onus o JOIN port_searches m ON m.mac = o.name AND m.port IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY o.pos, m.id_reservation_onu DESC, m.splitter_no DESC) = 1
),
found AS (
    FROM target_fibers WHERE project_id IN (FROM working_project) QUALIFY pos = min(pos) OVER (PARTITION BY id)
),
first_ports AS (
    SELECT p.port.id AS port_id, c.id AS cto_id, p.port.name AS port_name
    FROM (SELECT *, generate_subscripts(item.ports, 1) AS port_no, unnest(item.ports) AS port FROM cto_splitters) p
    JOIN project_ctos c ON c.pos = p.cto_pos
    QUALIFY row_number() OVER (PARTITION BY p.port.id ORDER BY cto_pos, splitter_no, port_no) = 1
)
SELECT e.onu_id, f.id AS fiber_id, coalesce(e.output_id, f.output_port_id) AS output_port_id,
       e.input_id AS expected_input_id, f.input_port_id AS found_input_id, p.cto_id AS found_cto_id,
       p.port_name AS found_port_name,
       CASE WHEN f.id IS NULL THEN 'MISSING'
            WHEN e.onu_id IS NULL THEN 'UNKNOWN'
            WHEN (e.input_id = f.input_port_id) IS NOT TRUE THEN 'MISWIRED'
            WHEN EXISTS (FROM found g WHERE g.pos < f.pos AND g.input_port_id = f.input_port_id
                                        AND g.output_port_id = f.output_port_id) THEN 'DOUBLED'
            ELSE 'SAME' END AS status
FROM expected e
FULL JOIN found f ON f.output_port_id = e.output_id
LEFT JOIN first_ports p ON p.port_id = f.input_port_id
