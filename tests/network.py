"""Test data for one subscriber with a complete network path and all load lookup tables. All credentials are fake."""

MAC = "02:AB:00:00:00:01"
WIFI_RADIO_CONFIG = {
    "wifi_index": 1,
    "wifi_region": "BRAZIL",
    "wifi_channel_width": "_20",
}
RESERVATION = {
    "id_reservation_onu": 1,
    "id_usuarios": 1,
    "id_cross_port": 1,
    "id_onu_type": 1,
    "id_onu_profile": 1,
    "id_olt": 1,
    "id_lan_configuration_onu": 1,
    "mac": MAC,
    "latitude": "-34,61",
    "longitude": "-58.5",
    "cardpon": 3,
    "portpon": 4,
    "wifi_ssid": "home",
    "wifi_password": "fake-wifi",
    "tel_number1": "",
    "tel_pwd1": "fake-line-1",
    "tel_number2": "556",
    "tel_pwd2": "fake-line-2",
}
ONU = {
    "project_id": 7,
    "id": 60,
    "name": MAC,
    "latitude": 3.0,
    "ports": [{"id": 600, "name": "pon 0"}],
}


def build_small_network(**overrides):
    ports = [
        {"id": 510, "name": "SP output port 10"},
        {"id": 501, "name": "SP output port 1"},
    ]
    user = {
        "nombre": "A" * 27,
        "apellido": "bñx",
        "n_cliente": "007",
        "direccion": ' 1 "Main", St\r\n2 ',
        "id_ciudad": 1,
    }
    forwarding_rule = {
        "id_reservation_onu": 1,
        "target_ip": "10.0.0.5",
        "external_port_from": 80,
        "external_port_to": 81,
    }
    secrets = {
        "password": "fake-ssh",
        "enable_password": "fake-enable",
        "comunidad_read": "fake-read",
    }
    router_config = {
        "bridge_service": {"enabled": False},
        "router_service": {"wifi": {"wifi2g": WIFI_RADIO_CONFIG}},
    }
    return {
        "usuarios": [{"id_usuarios": 1, **user}],
        "reservation_onu": [RESERVATION],
        "cross_port": [
            {"id_cross_port": 1, "id_splitter_salidas": 1, "id_troncales_nap": 1}
        ],
        "splitter_salidas": [{"id_splitter_salidas": 1, "id_splitter": 1, "salida": 1}],
        "splitter": [{"id_splitter": 1, "codigo": "SP", "id_armario": 1}],
        "troncales_nap": [
            {
                "id_troncales_nap": 1,
                "id_nap_salidas": 1,
                "id_armarios": 1,
                "codigo": "TR",
            }
        ],
        "nap_salidas": [{"id_nap_salidas": 1, "id_nap": 1, "salida": 2}],
        "nap": [
            {"id_nap": 1, "codigo": "Ñ 1", "latitude": "1.5", "longitude": "x"},
            {"id_nap": 2, "codigo": "BARE"},
        ],
        "armarios": [{"id": 1, "descripcion": "Corner"}],
        "reservation_pppoe": [
            {
                "id": 1,
                "id_usuario": 1,
                "enable": 1,
                "username": "ana",
                "password": "fake-pppoe",
            }
        ],
        "lan_configuration_onu": [
            {"id": 1, "local_ip": "10.0.0.1", "dhcp_iprange_start": ""}
        ],
        "dmz_configuration": [{"id": 1, "id_reservation_onu": 1, "ipaddr": "10.0.0.9"}],
        "forwarding_configuration": [
            {"id": 2, **forwarding_rule, "protocol": "UDP"},
            {"id": 1, **forwarding_rule, "protocol": "TCP"},
        ],
        "ciudades": [{"id": 1, "nombre": "Lugar"}],
        "olt": [
            {
                "id": 1,
                "name": "North",
                "ip": "192.0.2.1",
                "username": "operator",
                "latitude": "-31.4",
                **secrets,
            }
        ],
        "vlan": [
            {"id": 1, "nombre": "Internet-2", "vlan": 270},
            {"id": 2, "nombre": "Gestion", "vlan": 9},
        ],
        "olt_vlan": [{"id": 1, "id_lan2lan": 1, "id_olt": 1}],
        "onu_type": [{"id": 1, "name": "M1"}],
        "onu_profile": [{"id": 1, "name": "FAST", "id_onu_profile_type": 1}],
        "bridge": [
            {
                "id": 1,
                "id_onu_profile": 1,
                "host": "ppp",
                "vlan": 270,
                "bw_up": 10,
                "bw_down": 100,
            }
        ],
        "target_projects": [{"id": 7, "name": "Town"}, {"id": 3}],
        "target_olts": [{"id": 11, "ip_address": "192.0.2.1"}],
        "target_onu_types": [{"id": 22, "model": "M1"}, {"id": 21, "model": "M1"}],
        "target_vlans": [
            {"id": 31, "vid": 270},
            {"id": 32, "vid": 9, "service_type": "MANAGEMENT"},
        ],
        "target_services": [{"id": 41, "name": "FAST", **router_config}],
        "target_packages": [{"id": 45, "name": "FAST", "internet_service_id": 41}],
        "target_ctos": [
            {
                "project_id": 7,
                "id": 50,
                "name": "Ñ 1",
                "latitude": 1.5,
                "splitters": [{"name": "SP", "ports": ports}],
            }
        ],
        "target_onus": [ONU],
    } | overrides
