-- Each table as its id and a JSON list of its own columns.
WITH landed(table_name, id, own) AS (
    SELECT 'usuarios', id_usuarios, json_array(*COLUMNS(*)) FROM usuarios
    UNION ALL SELECT 'reservation_onu', id_reservation_onu, json_array(*COLUMNS(*)) FROM reservation_onu
    UNION ALL SELECT 'cross_port', id_cross_port, json_array(*COLUMNS(*)) FROM cross_port
    UNION ALL SELECT 'splitter_salidas', id_splitter_salidas, json_array(*COLUMNS(*)) FROM splitter_salidas
    UNION ALL SELECT 'splitter', id_splitter, json_array(*COLUMNS(*)) FROM splitter
    UNION ALL SELECT 'troncales_nap', id_troncales_nap, json_array(*COLUMNS(*)) FROM troncales_nap
    UNION ALL SELECT 'nap_salidas', id_nap_salidas, json_array(*COLUMNS(*)) FROM nap_salidas
    UNION ALL SELECT 'nap', id_nap, json_array(*COLUMNS(*)) FROM nap
    UNION ALL SELECT kind, id, json_array(descripcion) FROM armarios
    UNION ALL SELECT kind, id, json_array(id_usuario, enable, username, password) FROM reservation_pppoe
    UNION ALL SELECT kind, id, json_array(local_ip, subnetmask, dhcp_iprange_start, dhcp_iprange_end)
        FROM lan_configuration_onu
    UNION ALL SELECT kind, id, json_array(id_reservation_onu, ipaddr) FROM dmz_configuration
    UNION ALL SELECT kind, id,
    json_array(id_reservation_onu, target_ip, target_netmask, external_port_from, external_port_to,
                                          internal_port_from, internal_port_to, protocol) FROM forwarding_configuration
    UNION ALL SELECT kind, id, json_array(nombre) FROM ciudades
    UNION ALL SELECT kind, id,
    json_array(name, ip, username, password, enable_password, comunidad_read, comunidad_write,
                                          latitude, longitude) FROM olt
    UNION ALL SELECT kind, id, json_array(nombre, vlan) FROM vlan
    UNION ALL SELECT kind, id, json_array(id_lan2lan, id_olt) FROM olt_vlan
    UNION ALL SELECT kind, id, json_array(name) FROM onu_type
    UNION ALL SELECT kind, id, json_array(name, id_onu_profile_type) FROM onu_profile
    UNION ALL SELECT kind, id, json_array(id_onu_profile, host, vlan, bw_up, bw_down) FROM bridge
)
SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
       count(*) FILTER (list_contains(json_type(own, '$[*]'), 'NULL')) AS incomplete_rows
FROM unnest([
    'usuarios', 'reservation_onu', 'cross_port', 'splitter_salidas', 'splitter', 'troncales_nap', 'nap_salidas', 'nap',
    'armarios', 'reservation_pppoe', 'lan_configuration_onu', 'dmz_configuration', 'forwarding_configuration',
    'ciudades', 'olt', 'vlan', 'olt_vlan', 'onu_type', 'onu_profile', 'bridge'
]) names(table_name)
LEFT JOIN landed USING (table_name)
GROUP BY table_name
