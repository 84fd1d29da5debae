-- The tables and terms that all statements build on.
WITH
armarios AS (FROM source_details WHERE kind = 'armarios'),
reservation_pppoe AS (FROM source_details WHERE kind = 'reservation_pppoe'),
lan_configuration_onu AS (FROM source_details WHERE kind = 'lan_configuration_onu'),
dmz_configuration AS (FROM source_details WHERE kind = 'dmz_configuration'),
forwarding_configuration AS (FROM source_details WHERE kind = 'forwarding_configuration'),
ciudades AS (FROM catalog_rows WHERE kind = 'ciudades'),
olt AS (FROM catalog_rows WHERE kind = 'olt'),
vlan AS (FROM catalog_rows WHERE kind = 'vlan'),
olt_vlan AS (FROM catalog_rows WHERE kind = 'olt_vlan'),
onu_type AS (FROM catalog_rows WHERE kind = 'onu_type'),
onu_profile AS (FROM catalog_rows WHERE kind = 'onu_profile'),
bridge AS (FROM catalog_rows WHERE kind = 'bridge'),
plan_mapping AS (FROM catalog_rows WHERE kind = 'plan_mapping'),
target_olts AS (FROM catalog_rows WHERE kind = 'target_olts'),
target_onu_types AS (FROM catalog_rows WHERE kind = 'target_onu_types'),
target_vlans AS (FROM catalog_rows WHERE kind = 'target_vlans'),
target_services AS (FROM catalog_rows WHERE kind = 'target_services'),
target_packages AS (FROM catalog_rows WHERE kind = 'target_packages'),

working_project AS (
    SELECT id FROM (FROM catalog_rows WHERE kind = 'target_projects' ORDER BY pos LIMIT 1) WHERE id <> 0
),
project_ctos AS (FROM target_nodes WHERE kind = 'target_ctos' AND project_id IN (FROM working_project)),
project_onus AS (FROM target_nodes WHERE kind = 'target_onus' AND project_id IN (FROM working_project)),
first_ctos AS (FROM project_ctos WHERE pos IN (SELECT min(pos) FROM project_ctos GROUP BY name)),
cto_splitters AS (
    SELECT pos AS cto_pos, name AS cto_name, generate_subscripts(splitters, 1) AS splitter_no, unnest(splitters) AS item
    FROM project_ctos
),

-- Every reservation with as much of its path as exists. An id is null unless its row was found.
paths AS (
    SELECT r.*, c.id_cross_port AS cross_port_id, t.id_troncales_nap, t.id_armarios, t.codigo AS trunk_code,
           o.id_nap_salidas, o.salida AS nap_outlet, n.id_nap, n.codigo AS nap_code,
           so.salida AS splitter_outlet, s.id_splitter, s.codigo AS splitter_code, s.id_armario,
           n.id_nap IS NOT NULL AND s.id_splitter IS NOT NULL AS complete,
           coalesce(o.salida, 0)::BIGINT - 1 AS port_number
    FROM reservation_onu r
    LEFT JOIN cross_port c ON c.id_cross_port = r.id_cross_port
    LEFT JOIN troncales_nap t ON t.id_troncales_nap = c.id_troncales_nap
    LEFT JOIN nap_salidas o ON o.id_nap_salidas = t.id_nap_salidas
    LEFT JOIN nap n ON n.id_nap = o.id_nap
    LEFT JOIN splitter_salidas so ON so.id_splitter_salidas = c.id_splitter_salidas
    LEFT JOIN splitter s ON s.id_splitter = so.id_splitter
),
feeds AS (
    SELECT DISTINCT id_nap, id_armarios
    FROM troncales_nap JOIN nap_salidas USING (id_nap_salidas)
    WHERE id_armarios IS NOT NULL
),
nap_splitters AS (
    SELECT f.id_nap, s.id_splitter, s.codigo, coalesce(s.salidas, 2) AS outlets
    FROM feeds f JOIN armarios a ON a.id = f.id_armarios JOIN splitter s ON s.id_armario = a.id
),
port_searches AS (
    SELECT p.id_reservation_onu, p.mac, p.port_number, c.id AS cto_id, c.latitude, c.longitude, s.splitter_no,
           s.item.ports AS ports,
           list_filter(s.item.ports,
               lambda x: regexp_matches(x.name, 'output port ' || port_number || '($|[^0-9])'))[1] AS port
    FROM paths p
    JOIN first_ctos c ON c.name = p.nap_code
    JOIN cto_splitters s ON s.cto_pos = c.pos AND s.item.name = p.splitter_code
),

-- The leading numbers of all coordinates, and whether the texts can be trusted.
positions AS (
    SELECT *,
           coalesce(try_cast(regexp_extract(latitude, number, 1) AS DOUBLE), 0) AS lat,
           coalesce(try_cast(regexp_extract(longitude, number, 1) AS DOUBLE), 0) AS lon,
           regexp_full_match(latitude, '-?\d+(\.\d+)?') AND regexp_full_match(longitude, '-?\d+(\.\d+)?') AS plain,
           plain AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0) AS located
    FROM (
        SELECT 'nap' AS source_table, id_nap AS id, latitude, longitude FROM nap
        UNION ALL
        SELECT 'reservation_onu', id_reservation_onu, latitude, longitude FROM reservation_onu
    ), (SELECT '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)' AS number)
),
nap_points AS (SELECT id AS id_nap, lat, lon, located FROM positions WHERE source_table = 'nap'),
reservation_points AS (
    SELECT id AS id_reservation_onu, lat, lon, located FROM positions WHERE source_table = 'reservation_onu'
),

subscriptions AS (
    SELECT r.*, p.name AS plan, o.ip AS olt_ip,
           CASE WHEN r.tel_number1 NOT IN ('', '0') THEN 1 WHEN r.tel_number2 NOT IN ('', '0') THEN 2 END AS line,
           coalesce(if(line IS NULL, m.package_n, m.package_tel), p.name) AS package_name,
           coalesce((SELECT enable = 1 FROM reservation_pppoe WHERE id_usuario = r.id_usuarios ORDER BY id LIMIT 1),
               false)
               AS routes
    FROM reservation_onu r
    LEFT JOIN onu_profile p ON p.id = r.id_onu_profile
    LEFT JOIN olt o ON o.id = r.id_olt
    LEFT JOIN (FROM plan_mapping QUALIFY pos = min(pos) OVER (PARTITION BY plan, olt_ip)) m
        ON m.plan = p.name AND m.olt_ip = o.ip
),
terminals AS (
    SELECT r.*, u.n_cliente AS contract, s.bridge_service.enabled IS NOT TRUE AS is_router,
           s.id IS NOT NULL AND EXISTS (FROM target_olts o WHERE o.ip_address = r.olt_ip) AS ready
    FROM subscriptions r
    JOIN usuarios u ON u.id_usuarios = r.id_usuarios
    LEFT JOIN (FROM target_packages QUALIFY pos = min(pos) OVER (PARTITION BY name)) p ON p.name = r.package_name
    LEFT JOIN (FROM target_services QUALIFY pos = min(pos) OVER (PARTITION BY id)) s ON s.id = p.internet_service_id
),
activations AS (
    SELECT t.* FROM terminals t LEFT JOIN reservation_pppoe a ON a.id_usuario = t.id_usuarios
    WHERE EXISTS (FROM working_project)
),

calls AS (
    SELECT *, coalesce(status BETWEEN 200 AND 299, false) AS accepted,
           CASE WHEN json_valid(body) THEN body END::JSON AS reply,
           CASE WHEN json_valid(request) THEN request END::JSON AS sent,
           CASE WHEN json_type(reply, '$.id') LIKE '%BIGINT' THEN try_cast(reply ->> '$.id' AS BIGINT) END AS reply_id
    FROM (SELECT DISTINCT * FROM api_log)
),
fetched_records AS (
    SELECT *, CASE WHEN json_type(record, '$.id') LIKE '%BIGINT' THEN try_cast(record ->> '$.id' AS BIGINT) END AS id
    FROM (
        SELECT call_id, sent_at, resource, envelope, generate_subscripts(records, 1) - 1 AS record_no,
               unnest(records) AS record
        FROM (
            SELECT *,
                   CASE WHEN json_type(reply) = 'ARRAY' THEN 'array'
                        WHEN json_type(reply, '$.items') = 'ARRAY' THEN 'items'
                        WHEN json_type(reply, '$.content') = 'ARRAY' THEN 'content'
                        WHEN json_type(reply) = 'OBJECT' THEN 'object' END AS envelope,
                   CASE envelope WHEN 'array' THEN json_extract(reply, '$[*]')
                                 WHEN 'items' THEN json_extract(reply, '$.items[*]')
                                 WHEN 'content' THEN json_extract(reply, '$.content[*]')
                                 WHEN 'object' THEN [reply] END AS records
            FROM calls WHERE method = 'GET' AND accepted
        )
    )
)
