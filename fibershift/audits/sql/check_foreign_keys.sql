WITH links(child_table, child_column, parent) AS (
    VALUES ('reservation_onu', 'id_usuarios', 'usuarios'), ('reservation_onu', 'id_cross_port', 'cross_port'),
           ('reservation_onu', 'id_onu_type', 'onu_type'), ('reservation_onu', 'id_onu_profile', 'onu_profile'),
           ('reservation_onu', 'id_olt', 'olt'),
           ('reservation_onu', 'id_lan_configuration_onu', 'lan_configuration_onu'),
           ('cross_port', 'id_splitter_salidas', 'splitter_salidas'),
           ('cross_port', 'id_troncales_nap', 'troncales_nap'),
           ('troncales_nap', 'id_nap_salidas', 'nap_salidas'), ('troncales_nap', 'id_armarios', 'armarios'),
           ('nap_salidas', 'id_nap', 'nap'), ('splitter_salidas', 'id_splitter', 'splitter'),
           ('splitter', 'id_armario', 'armarios'), ('usuarios', 'id_ciudad', 'ciudades'),
           ('reservation_pppoe', 'id_usuario', 'usuarios'),
           ('dmz_configuration', 'id_reservation_onu', 'reservation_onu'),
           ('forwarding_configuration', 'id_reservation_onu', 'reservation_onu')
),
all_rows(table_name, id, fields) AS (
    SELECT 'usuarios', id_usuarios, to_json(t) FROM usuarios t
    UNION ALL SELECT 'reservation_onu', id_reservation_onu, to_json(t) FROM reservation_onu t
    UNION ALL SELECT 'cross_port', id_cross_port, to_json(t) FROM cross_port t
    UNION ALL SELECT 'splitter_salidas', id_splitter_salidas, to_json(t) FROM splitter_salidas t
    UNION ALL SELECT 'splitter', id_splitter, to_json(t) FROM splitter t
    UNION ALL SELECT 'troncales_nap', id_troncales_nap, to_json(t) FROM troncales_nap t
    UNION ALL SELECT 'nap_salidas', id_nap_salidas, to_json(t) FROM nap_salidas t
    UNION ALL SELECT 'nap', id_nap, to_json(t) FROM nap t
    UNION ALL SELECT kind, id, to_json(t) FROM source_details t
    UNION ALL SELECT kind, id, NULL FROM catalog_rows
),
children AS (
    SELECT links.*, id, (fields ->> child_column)::BIGINT AS value,
           value IS NULL OR (child_column = 'id_cross_port' AND value <= 0) AS is_unset
    FROM links LEFT JOIN all_rows ON table_name = child_table
),
judged AS (
    SELECT *, NOT is_unset AND NOT EXISTS (FROM all_rows p WHERE p.table_name = parent AND p.id = value) AS orphan
    FROM children
)
SELECT child_table, child_column, count(id) AS child_rows, count(id) FILTER (is_unset) AS unset,
       count(*) FILTER (orphan) AS orphans, count(DISTINCT value) FILTER (orphan) AS missing_parents,
       min(value) FILTER (orphan) AS lowest_missing
FROM judged
GROUP BY ALL
