"""Test audit, planning and reconciliation jobs on small, hand-verifiable cases. All credentials are fake."""

import json

from fibershift.audits.plant import find_undersized_splitters
from fibershift.audits.settings import find_shared_logins, validate_wifi_settings
from fibershift.monitoring.failures import list_outage_resends
from fibershift.monitoring.projects import log_run_projects
from fibershift.planning.runs import plan_rollback
from fibershift.reconciliation.activations import reconcile_activations
from fibershift.reconciliation.fibers import list_fiber_candidates, reconcile_fibers
from fibershift.reconciliation.ledger import list_surplus_records
from fibershift.run import Run
from tests.network import ONU, RESERVATION, build_small_network
from tests.support import make_api_call, read_log, rows


def build_network_with_bridge_profile(*reservation_overrides, **tables):
    """Build the small network with one reservation per override and a bridge-service profile (ID 2)."""
    reservations = [
        RESERVATION | {"id_reservation_onu": n} | fields
        for n, fields in enumerate(reservation_overrides)
    ]
    network = build_small_network(reservation_onu=reservations, **tables)
    network["onu_profile"].append({"id": 2, "name": "BRIDGE"})
    network["target_services"].append({"id": 42, "bridge_service": {"enabled": True}})
    network["target_packages"].append(
        {"id": 46, "name": "BRIDGE", "internet_service_id": 42}
    )
    return network


def test_wifi_validation_applies_only_to_routers_being_activated(spark, data):
    short_password = {"wifi_password": "short"}
    cases = (
        short_password,
        short_password | {"id_onu_profile": 2},
        short_password | {"id_usuarios": 9},
        {"wifi_password": "aB" * 32},
    )
    data_dir = data(
        **build_network_with_bridge_profile(*cases, {"wifi_ssid": "ñ" * 15})
    )
    assert rows(validate_wifi_settings(spark, data_dir).drop("wifi_ssid")) == [
        (0, "BAD_KEY"),
        (4, "SSID_TOO_LONG"),
    ]


def test_only_duplicate_posts_produce_surplus_records(spark, data):
    vlans = [
        make_api_call(
            n,
            resource="vlan",
            ref="270",
            request=f'{{"name":"V{n}"}}',
            body=f'{{"id":{n}}}',
        )
        for n in (1, 2)
    ]
    onus = [
        make_api_call(
            n,
            n,
            ref="M",
            request=f'{{"name":"M","createdDate":"{n}"}}',
            body=f'{{"id":{n}}}',
        )
        for n in (3, 4)
    ]
    surplus_df = list_surplus_records(spark, data(api_log=vlans + onus))
    assert rows(surplus_df.select("ref", "surplus_id", "kept_id")) == [("M", 3, 4)]


def test_splitter_is_undersized_only_when_outlet_exceeds_capacity(spark, data):
    assert rows(find_undersized_splitters(spark, data(**build_small_network()))) == []
    fifth_outlet = [{"id_nap_salidas": 1, "id_nap": 1, "salida": 5}]
    assert rows(
        find_undersized_splitters(
            spark, data(**build_small_network(nap_salidas=fifth_outlet))
        )
    ) == [(1, "SP", 2, 1, 5)]


def test_outage_resends_include_only_documents_undelivered_by_outage(spark, data):
    outage_calls = [
        make_api_call(n, ref=ref, status=503)
        for n, ref in enumerate(["lost", "lost", "mended", None, None])
    ]
    later_calls = [
        make_api_call(10, 60, ref="mended"),
        make_api_call(11, 60, ref="unlucky", status=503),
    ]
    assert rows(
        list_outage_resends(spark, data(api_log=outage_calls + later_calls))
    ) == [("onus", "lost", 2, 1)]


def test_rollback_deletes_fibers_before_onus_and_flags_reused_records(spark, data):
    create_calls = [
        make_api_call(1, body='{"id":5}'),
        make_api_call(2, 1, run_id=2, body='{"id":5}'),
    ]
    other_calls = [
        make_api_call(3, resource="fibers", body='{"id":5}'),
        make_api_call(4, status=500, body='{"id":6}'),
    ]
    steps = (
        plan_rollback(spark, data(api_log=create_calls + other_calls))
        .orderBy("step")
        .collect()
    )
    assert [(step.run_id, step.resource, step.reused) for step in steps] == [
        (1, "fibers", False),
        (1, "onus", True),
    ]


def test_shared_login_conflicts_only_between_routers(spark, data):
    logins = [
        (1, "ana"),
        (2, "ana"),
        (3, "ana"),
        (9, "ana"),
        (1, "bea"),
        (3, "bea"),
        (2, "Bea"),
        (1, ""),
        (2, ""),
    ]
    network = build_network_with_bridge_profile(
        {},
        {"id_usuarios": 2},
        {"id_usuarios": 3, "id_onu_profile": 2},
        usuarios=[{"id_usuarios": n} for n in (1, 2, 3)],
        late_pppoe=[
            {"id": n, "id_usuario": user, "username": name}
            for n, (user, name) in enumerate(logins)
        ],
    )
    assert rows(find_shared_logins(spark, data(**network))) == [
        ("ana", 1, 2, 3, 1, True),
        ("ana", 2, 1, 3, 1, True),
        ("ana", 3, 1, 3, 0, False),
        ("bea", 1, 1, 2, 1, False),
        ("bea", 3, 1, 2, 0, False),
    ]


def test_activations_are_counted_per_contract(spark, data):
    users = [
        {"id_usuarios": n, "n_cliente": contract}
        for n, contract in enumerate(["007", "007", None])
    ]
    accounts = [{"id": n, "id_usuario": 0} for n in range(2)]
    attempts = [("007", 201), ("007", None), ("7", 201), (None, 201)]
    log = [
        make_api_call(n, n, resource="activity", ref=ref, status=status)
        for n, (ref, status) in enumerate(attempts)
    ]
    reservations = {"id_usuarios": 0}, {"id_olt": None}, {"id_usuarios": 2}
    data_dir = data(
        **build_network_with_bridge_profile(
            *reservations, usuarios=users, reservation_pppoe=accounts, api_log=log * 2
        )
    )
    assert rows(reconcile_activations(spark, data_dir)) == [
        (None, 1, 1, 0, 1, 1, 201, "COMPLETE"),
        ("007", 2, 3, 1, 2, 1, None, "PARTIAL"),
        ("7", 0, 0, 0, 1, 1, 201, "UNKNOWN"),
    ]


def test_fiber_reconciliation_assigns_all_five_statuses(spark, data):
    connections = [
        (1, 501, 600),
        (1, 510, 600),
        (2, 501, 600),
        (3, 510, 600),
        (4, 600, 501),
    ]
    fibers = [
        {"project_id": 7, "id": id_, "input_port_id": a, "output_port_id": b}
        for id_, a, b in connections
    ]
    data_dir = data(
        **build_small_network(
            target_fibers=fibers, target_onus=[ONU, ONU | {"id": 61, "ports": []}]
        )
    )
    assert rows(reconcile_fibers(spark, data_dir)) == [
        (None, 4, 501, None, 600, None, None, "UNKNOWN"),
        (60, 1, 600, 501, 501, 50, "SP output port 1", "SAME"),
        (60, 2, 600, 501, 501, 50, "SP output port 1", "DOUBLED"),
        (60, 3, 600, 501, 510, 50, "SP output port 10", "MISWIRED"),
        (61, None, None, 501, None, None, None, "MISSING"),
    ]


def test_logs_candidate_ports_when_expected_port_is_missing(spark, data, out):
    data_dir = data(
        **build_small_network(
            nap_salidas=[{"id_nap_salidas": 1, "id_nap": 1, "salida": 4}]
        )
    )
    assert rows(
        list_fiber_candidates(spark, data_dir, Run(str(out))).drop("onu_pos")
    ) == [
        (1, "PORT_NOT_FOUND", "output port 3", 50, 1, 1, 510, "SP output port 10"),
        (1, "PORT_NOT_FOUND", "output port 3", 50, 1, 2, 501, "SP output port 1"),
    ]
    (diagnosis,) = (json.loads(entry["diagnosis"]) for entry in read_log(out, "FIBERs"))
    assert (diagnosis["sought"], [port["port_id"] for port in diagnosis["found"]]) == (
        "output port 3",
        [510, 501],
    )


def test_logs_first_project_or_warning_per_run(spark, data, out):
    project = {"name": "Town", "id": 7, "area": None, "password": "fake-secret"}
    invalid_bodies = [
        '{"items":[{"id":0},{"id":7}]}',
        '{"items":[{"id":"7"}]}',
        '[{"id":7}]',
        "null",
    ]
    bodies = [
        json.dumps({"items": [project]}),
        *invalid_bodies,
        '{"items":[{"id":7}]',
        None,
    ]
    lookup_fields = {"method": "GET", "resource": "projects", "status": 500}
    log = [
        make_api_call(20 + n, run_id=n, body=body, **lookup_fields)
        for n, body in enumerate(bodies)
    ]
    log += [
        make_api_call(1, 1, body=bodies[0], **lookup_fields),
        make_api_call(2),
        make_api_call(3, run_id=9),
    ]

    project_row, *warning_rows = rows(
        log_run_projects(spark, data(api_log=log * 2), Run(str(out)))
    )

    assert (*project_row[:4], json.loads(project_row[4]), project_row[5]) == (
        0,
        20,
        "Project",
        7,
        project,
        0,
    )
    expected = [
        (n, 20 + n, "WARNING", None, body, int(n == 1))
        for n, body in enumerate([*invalid_bodies, None, None], 1)
    ]
    assert warning_rows == [*expected, (9, None, "WARNING", None, None, 1)]
    assert [json.loads(entry["reply"]) for entry in read_log(out, "Project")] == [
        project | {"password": "***"}
    ]
    assert len(read_log(out, "WARNING")) == 7
