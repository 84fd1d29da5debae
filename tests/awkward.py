"""Generate a small network of edge-case data: nulls, empty values, duplicates, orphaned keys, padded and malformed values.

All names, credentials and corrupted responses are synthetic test data.
"""

import json
import random
from datetime import timedelta

from tests.support import make_api_call

TEXTS = [
    "",
    " ",
    "Muñoz",
    "Muñoz",
    'say "hi", \\ ok',
    "two\nlines",
    "cr\r\nlf ",
    "🏠" * 31,
    "007",
    "null",
]
CODES = [
    "NAP-1",
    "NAP-2",
    "NAP-3",
    "nap 1",
    " NAP_2.",
    "Ñ #4 & +/*~",
    "ñ4",
    "",
    "--",
    "N5",
    "N6",
    "N7",
]
SPLITTERS = ["S1", "S1", "S2", "s1", ""]
MACS = [
    "",
    "02:ab:00:00:00:01",
    "02AB.0000.0001",
    "02:AB:00:00:00:01\n",
    *(f"02:AB:00:00:00:0{n}" for n in range(10)),
]
PHONES = ["", "0", "00", " ", "555"]
PLANS = ["FAST", "fast", "SLOW", "VOICE", ""]
HOSTS = ["192.0.2.1", "192.0.2.2", "192.0.2.3"]
MALFORMED_NUMBERS = [
    "",
    "0",
    "-0.0",
    "-34,61",
    " 1.5",
    "1.5\n",
    "12abc",
    ".5",
    "5.",
    "+3",
    "1e2",
    "1e",
    "NaN",
    "-",
    "91",
    "٣",
]
MALFORMED_IP_ADDRESSES = ["", "10.0.0.256", "10.0.0", " 10.0.0.1", "1.1.1.1\n"]
IP_ADDRESSES = [
    "10.0.0.1",
    "10.0.0.9",
    "010.0.0.200",
    "10.0.1.5",
] * 4 + MALFORMED_IP_ADDRESSES
SUBNET_MASKS = ["255.255.255.0"] * 4 + [
    "255.255.0.0",
    "0.0.0.0",
    "255.255.255.255",
    "255.0.255.0",
    "x",
]
PORT_NAMES = [
    *(f"S output port {n}" for n in (0, 1, 2, 10, -1, "01")),
    "output port 1",
    "output port x, output port 0 and output port 2",
    "S OUTPUT PORT 1",
    "S input port 0",
]
MALFORMED_JSON = [
    "",
    " ",
    "<html>",
    '{"id":1',
    '{"id":1} x',
    '{"id":1}]',
    "[1] [2]",
    "{'id':1}",
    "null",
    "7",
    '"text"',
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)

    def pick_or_null(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def make_list(factory, max_length):
        return pick_or_null([[factory() for _ in range(rng.randint(0, max_length))]])

    def make_table(id_column, num_rows, **columns):
        """Generate rows with shuffled IDs starting at -1. Each column spec is a sequence to sample or a callable."""
        ids = rng.sample(range(-1, num_rows - 1), num_rows)
        return [
            {
                id_column: id_,
                **{
                    name: spec() if callable(spec) else pick_or_null(spec)
                    for name, spec in columns.items()
                },
            }
            for id_ in ids
        ]

    def foreign_keys(num_rows):
        return range(-1, num_rows + 1)

    def make_coordinate():
        return (
            pick_or_null(MALFORMED_NUMBERS)
            if rng.random() < 0.15
            else f"-20.00{rng.randint(0, 40):02d}"
        )

    def make_ports():
        return make_list(
            lambda: pick_or_null(
                [{"id": pick_or_null(range(1000)), "name": pick_or_null(PORT_NAMES)}]
            ),
            9,
        )

    def make_splitters():
        return make_list(
            lambda: pick_or_null(
                [{"name": pick_or_null(SPLITTERS), "ports": make_ports()}]
            ),
            5,
        )

    def make_target_nodes(num_rows, **columns):
        target_coordinates = dict.fromkeys(
            ("latitude", "longitude"), [0.0, -20.001, -20.0010004, -20.002]
        )
        return make_table(
            "row",
            num_rows,
            id=lambda: rng.randrange(num_rows),
            project_id=lambda: rng.choice([7] * 7 + [3]),
            **target_coordinates,
            **columns,
        )

    def make_record():
        fields = {
            "id": [1, 2, 3, 4, 2**40, "2", 2.5, True],
            "name": ["NAP-1", "Ñ", 'a"b', 5],
            "latitude": [1, 1.0, -20.001, "1"],
            "longitude": [0, -20.001],
            "Name": ["x", [1, None], {"a": 1}],
            "a.b": ["", "two\nlines"],
            "vid": [270],
            "message": ["Lock 12 on 3", "Lock 7 on 45", "lock 1", 9],
            "fingerprint": ["F1", "F2", 1],
        }
        return {
            name: pick_or_null(fields[name])
            for name in rng.sample(list(fields), rng.randint(4, len(fields)))
        }

    def make_response_body():
        items = make_list(
            lambda: pick_or_null(
                [make_record(), make_record(), make_record(), 3, '{"id":1}']
            ),
            3,
        )
        payload = rng.choice(
            [make_record()] * 4
            + [items] * 3
            + [{"items": items, "content": [make_record()]}, {"content": items}]
        )
        return (
            pick_or_null(MALFORMED_JSON)
            if rng.random() < 0.2
            else json.dumps(payload, indent=rng.choice([None, 1]))
        )

    def make_request_body():
        secret = pick_or_null(
            ["fake-secret", 7, ["fake-secret"], {"old": "fake-secret"}]
        )
        ssh = {
            "fingerprint": rng.choice([None, "F1", "F2"]),
            "user": pick_or_null(TEXTS),
            "password": pick_or_null(["fake-secret"]),
        }
        payload = {
            "ipAddress": pick_or_null(HOSTS),
            "sshParameters": pick_or_null([ssh]),
            "lines": [{"PassWord2": secret}],
        }
        return (
            pick_or_null([*MALFORMED_JSON, "[]"])
            if rng.random() < 0.2
            else json.dumps(payload)
        )

    def make_log_entry(call_id):
        minute = rng.randrange(25) * rng.choice([1, 1, 5])
        resource = rng.choice(
            ["olt", "olt", "ctos", "onus", "fibers", "servicepackage", "Other/", ""]
        )
        row = make_api_call(
            call_id,
            minute,
            run_id=rng.randrange(3),
            method=rng.choice(["GET", "GET", "POST", "POST", "POST", "post"]),
            resource=resource,
            ref=pick_or_null(
                {"olt": HOSTS, "ctos": CODES, "servicepackage": PLANS}.get(
                    resource, MACS
                )
            ),
            request=make_request_body(),
            status=pick_or_null(
                [503, 500, 200]
                if 5 <= minute < 15 or minute == 20
                else [200] * 5 + [299, 199, 300, 400, 499]
            ),
            latency_ms=pick_or_null(range(500)),
            body=make_response_body(),
        )
        return row | {
            "logged_at": row["sent_at"] + timedelta(days=rng.choice([0, 0, 0, 2]))
        }

    source_coordinates = {"latitude": make_coordinate, "longitude": make_coordinate}
    calls = [make_log_entry(call_id) for call_id in range(900)]
    for call_id in range(900, 1000):
        list_body = json.dumps([make_record() for _ in range(3)] * 2)
        calls.append(
            make_log_entry(call_id)
            | {
                "method": "GET",
                "resource": pick_or_null(["ctos"]) or "onus",
                "status": 200,
                "body": list_body,
            }
        )
    calls += [
        make_api_call(1000 + n, resource="fibers", ref=mac, status=422)
        for n, mac in enumerate(MACS)
    ]
    calls += [
        make_api_call(
            2000 + n, ref="twice", request='{"name":"twice"}', body=f'{{"id":{n}}}'
        )
        for n in range(2)
    ]
    project_bodies = [
        '{"items":[{"id":7,"name":"Town","area":null}]}',
        '{"items":[{"id":0},{"id":7}]}',
        '{"items":[7]}',
    ]
    for n, response_body in enumerate(
        [*project_bodies, '{"items":[{"id":"7"}]}', '[{"id":7}]', None, *MALFORMED_JSON]
    ):
        call_fields = {
            "run_id": 10 + n,
            "method": "GET",
            "resource": "projects",
            "status": 500,
        }
        calls += [
            make_api_call(3100 + n, body=response_body, **call_fields),
            make_api_call(3000 + n, 1, body=project_bodies[0], **call_fields),
        ]
    port_numbers = [1, 2, 3, 64, 65, 8000, 65535, -5, 2**31 - 1]
    return {
        "usuarios": make_table(
            "id_usuarios",
            60,
            **dict.fromkeys(("nombre", "apellido", "n_cliente", "direccion"), TEXTS),
            email=["none@example.com"] * 9
            + ["plain", " A1@example.com ", *(f"a{n}@example.com" for n in range(25))],
            telefono=[
                "123456",
                *(f"{prefix}555-00{n:02d}" for n in range(60) for prefix in ("", "+")),
            ],
            id_ciudad=foreign_keys(3),
        ),
        "reservation_onu": make_table(
            "id_reservation_onu",
            420,
            **source_coordinates,
            **dict.fromkeys(("tel_number1", "tel_number2"), PHONES),
            **dict.fromkeys(
                ("wifi_ssid", "wifi_password", "tel_pwd1", "tel_pwd2"), TEXTS
            ),
            **dict.fromkeys(("cardpon", "portpon"), [0, 1]),
            id_usuarios=[17] * 30 + list(foreign_keys(60)),
            id_cross_port=[0] * 12 + list(foreign_keys(90)),
            id_onu_type=foreign_keys(5),
            id_onu_profile=foreign_keys(9),
            id_olt=foreign_keys(5),
            id_lan_configuration_onu=foreign_keys(80),
            mac=MACS,
        ),
        "cross_port": make_table(
            "id_cross_port",
            90,
            id_splitter_salidas=foreign_keys(50),
            id_troncales_nap=foreign_keys(70),
        ),
        "splitter_salidas": make_table(
            "id_splitter_salidas", 50, id_splitter=foreign_keys(20), salida=range(4)
        ),
        "splitter": make_table(
            "id_splitter",
            20,
            codigo=SPLITTERS,
            salidas=[-2, -1, 0, 2, 8],
            id_armario=foreign_keys(12),
            codigo_troncal_nap=TEXTS,
        ),
        "troncales_nap": make_table(
            "id_troncales_nap",
            70,
            id_nap_salidas=foreign_keys(80),
            id_armarios=foreign_keys(14),
            codigo=TEXTS,
        ),
        "nap_salidas": make_table(
            "id_nap_salidas", 80, id_nap=foreign_keys(30), salida=range(4)
        ),
        "nap": make_table(
            "id_nap", 30, **source_coordinates, codigo=CODES, comentario=TEXTS
        ),
        "armarios": make_table("id", 12, descripcion=TEXTS),
        "reservation_pppoe": make_table(
            "id",
            60,
            id_usuario=foreign_keys(60),
            enable=[0, 1, 1, 2],
            username=TEXTS,
            password=TEXTS,
        ),
        "lan_configuration_onu": make_table(
            "id",
            80,
            subnetmask=SUBNET_MASKS,
            **dict.fromkeys(
                ("local_ip", "dhcp_iprange_start", "dhcp_iprange_end"), IP_ADDRESSES
            ),
        ),
        "dmz_configuration": make_table(
            "id", 20, id_reservation_onu=[*foreign_keys(9), 999], ipaddr=IP_ADDRESSES
        ),
        "forwarding_configuration": make_table(
            "id",
            120,
            **dict.fromkeys(
                (
                    "external_port_from",
                    "external_port_to",
                    "internal_port_from",
                    "internal_port_to",
                ),
                port_numbers,
            ),
            id_reservation_onu=[1, 1, 2, 999],
            target_ip=HOSTS,
            target_netmask=SUBNET_MASKS,
            protocol=["TCP", "tcp", "tcp ", "É", "é"],
        ),
        "ciudades": make_table("id", 3, nombre=TEXTS),
        "olt": make_table(
            "id",
            5,
            ip=HOSTS,
            **dict.fromkeys(("name", "username", "password", "comunidad_write"), TEXTS),
        ),
        "vlan": make_table(
            "id",
            24,
            nombre=["gestion", "Gestion 3", "VoIP", "voıp", 'x_Internet-2@.;"', "٣"],
            vlan=[1, 2, 3],
        ),
        "olt_vlan": make_table(
            "id", 24, id_lan2lan=foreign_keys(24), id_olt=foreign_keys(5)
        ),
        "onu_type": make_table("id", 5, name=["M1", "M1", "M2", "m1"]),
        "onu_profile": make_table(
            "id", 9, name=PLANS, id_onu_profile_type=foreign_keys(5)
        ),
        "bridge": make_table(
            "id",
            24,
            id_onu_profile=foreign_keys(9),
            host=["ppp", "ppp", "PPP"],
            vlan=[1, 2, 3],
            bw_up=[1, 2],
            bw_down=[5, 2**40],
        ),
        "plan_mapping": make_table(
            "id", 16, plan=PLANS, olt_ip=HOSTS, package_n=PLANS, package_tel=PLANS
        ),
        "target_projects": [{"id": 7}, {"id": 3}],
        "target_olts": make_table("id", 4, ip_address=HOSTS[:2]),
        "target_onu_types": make_table("id", 3, model=["M1"]),
        "target_vlans": make_table(
            "id", 6, vid=[1, 2], service_type=["MANAGEMENT", "management"]
        ),
        "target_services": make_table(
            "id",
            5,
            name=PLANS,
            bridge_service=[{"enabled": value} for value in (True, False, None)],
        ),
        "target_packages": make_table(
            "id", 7, name=PLANS[:4], internet_service_id=foreign_keys(5)
        ),
        "target_ctos": make_target_nodes(16, name=CODES, splitters=make_splitters),
        "target_onus": make_target_nodes(
            260,
            name=[*MACS[1:], "unknown"],
            ports=make_ports,
            sensors=lambda: make_list(lambda: pick_or_null(TEXTS), 2),
        ),
        "api_log": calls + rng.choices(calls, k=120),
        "late_pppoe": make_table("id", 30, id_usuario=foreign_keys(60), username=TEXTS),
        "target_fibers": make_target_nodes(
            900, input_port_id=range(1000), output_port_id=range(1000)
        ),
    }
