SELECT o.pos AS onu_pos, o.id AS onu_id, m.port.id AS input_port_id, m.port.name AS input_port_name,
       count(*) OVER (PARTITION BY o.pos) AS input_count, o.ports[1].id AS output_port_id,
       o.ports[1].name AS output_port_name, coalesce(o.latitude, 0) AS onu_latitude,
       coalesce(o.longitude, 0) AS onu_longitude, coalesce(m.latitude, 0) AS cto_latitude,
       coalesce(m.longitude, 0) AS cto_longitude
FROM project_onus o
JOIN port_searches m ON m.mac = o.name AND m.port IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.pos ORDER BY m.id_reservation_onu DESC, m.splitter_no DESC) = 1
