WITH inputs AS (
    SELECT o.pos AS onu_pos, m.port.name, 'INPUT' AS type, coalesce(m.latitude, 0) AS latitude,
           coalesce(m.longitude, 0) AS longitude
    FROM project_onus o JOIN port_searches m ON m.mac = o.name AND m.port IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.pos ORDER BY id_reservation_onu DESC, splitter_no DESC) = 1
)
FROM inputs
UNION ALL
SELECT pos, ports[1].name, 'OUTPUT', coalesce(latitude, 0), coalesce(longitude, 0)
FROM project_onus WHERE pos IN (SELECT onu_pos FROM inputs)
