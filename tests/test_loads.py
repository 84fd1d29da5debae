"""Tests for the request payloads, logging and resume behavior of the loads. All credentials are fake."""

import json
import time
from datetime import datetime

import pytest
from pyspark import TaskContext

from fibershift.loads.activations import migrate_activations
from fibershift.loads.ctos import migrate_ctos
from fibershift.loads.fibers import (
    diagnose_fibers,
    migrate_fibers,
    migrate_fibers_for_macs,
)
from fibershift.loads.importer import record_import_calls, run_import
from fibershift.loads.network import migrate_whole_network, refresh_by_fetching
from fibershift.loads.olts import answer_fingerprint_challenges, migrate_olts
from fibershift.loads.onus import post_documents, resume_onu_load
from fibershift.loads.services import migrate_internet_services
from fibershift.monitoring.traffic import summarize_runs
from fibershift.operators.ordering import Page
from fibershift.reconciliation.ledger import upsert_id_ledger
from fibershift.run import Run
from fibershift.sinks.rehearsal import accept_all, accept_and_echo
from fibershift.sinks.transport import Reply, Request, RestTransport
from fibershift.sources.inventory import InputValidationError, Inventory
from fibershift.streaming.calls import stream_delivery_state
from tests.network import MAC, ONU, RESERVATION, build_small_network
from tests.support import RequestRecorder, make_api_call, read_log, rows, write_tables

PROJECT_PATH = "ospmanager/projects/7"
CREATED_AT = "2024-03-18T12:00:00.000Z"


def port(name, direction):
    null_fields = dict.fromkeys(
        ["id", "portConnected", "reservationCode", "networkComponent"]
    )
    return {
        "name": name,
        "type": direction,
        "status": "AVAILABLE",
        "connector": False,
        "fusion": False,
        **null_fields,
    }


@pytest.fixture
def wire(tmp_path):
    return RequestRecorder(tmp_path)


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    """Import the small network once and return the data directory, config, recorder, counts and payloads by path."""
    data_dir = tmp_path_factory.mktemp("import")
    recorder = RequestRecorder(data_dir)
    config = Run(str(data_dir / "out"), transport=recorder.transport())
    counts = rows(
        run_import(spark, write_tables(data_dir, **build_small_network()), config)
    )
    payloads_by_path = {}
    for request in recorder.requests():
        payloads_by_path.setdefault(request["path"], []).append(
            json.loads(request["body"])
        )
    return {
        "data": str(data_dir),
        "run": config,
        "wire": recorder,
        "counts": counts,
        **payloads_by_path,
    }


def test_olt_payloads(imported):
    ssh = {
        "password": "fake-ssh",
        "privilegedModePassword": "fake-enable",
        "user": "operator",
    }
    olt = {"description": "North", "ipAddress": "192.0.2.1", "location": ""}
    olt |= {"snmpV3Parameters": None, "snmpV2Parameters": {"community": "private"}}
    assert sorted(
        imported["ispmanager/olt"],
        key=lambda payload: payload["sshParameters"]["fingerprint"] or "",
    ) == [
        olt | {"sshParameters": ssh | {"fingerprint": fingerprint}}
        for fingerprint in (None, "REHEARSAL")
    ]


def test_cto_payloads(imported):
    splitter = {
        "name": "SP",
        "visibleName": "SP",
        "type": "SPLITTER_1X2",
        "balancing": "BALANCING_50x50",
        "id": None,
    }
    splitter |= {
        "connectorType": 1,
        "connectorized": True,
        "level": "ACCESS",
        "origin": "MANUAL",
        "address": "",
    }
    splitter |= {"latitude": 0, "longitude": 0}
    splitter["ports"] = [
        port("input 0", "INPUT"),
        port("output 1", "OUTPUT"),
        port("output 2", "OUTPUT"),
    ]
    cto = {
        "installation": "AIR_POLE",
        "operationalStatus": "PENDING",
        "origin": "MANUAL",
        "status": "ACTIVE",
        "type": 193,
    }
    cto |= {
        "sensors": [],
        "address": "",
        "referencePoint": "",
        "createdDate": CREATED_AT,
        "longitude": 0,
    }
    cto |= dict.fromkeys(["id", "connectorType", "lastModifiedDate", "note"])
    assert imported[f"{PROJECT_PATH}/ctos"] == [
        cto | {"name": "Ñ 1", "latitude": 1.5, "splitters": [splitter]},
        cto | {"name": "BARE", "latitude": 0, "splitters": []},
    ]


def test_onu_payload(imported):
    onu = {
        "name": MAC,
        "macAddress": MAC,
        "address": ' 1 "Main", St\r\n2 ',
        "latitude": -34,
        "longitude": -58.5,
        "type": 22,
    }
    onu |= {
        "managementState": "UNMANAGED",
        "administrativeState": "ACTIVE",
        "operationalState": "ACTIVE",
    }
    onu |= dict.fromkeys(
        ["gponSerialNumber", "description", "note", "referencePoint", "contractId"], ""
    )
    onu |= dict.fromkeys(["id", "lastModifiedDate", "connectorType"]) | {
        "georeferenced": True,
        "createdDate": CREATED_AT,
    }
    assert imported[f"{PROJECT_PATH}/onus"] == [onu]


def test_fiber_payload(imported):
    fiber = {
        "input": 501,
        "output": 600,
        "ports": [port("SP output port 1", "INPUT"), port("pon 0", "OUTPUT")],
    }
    fiber |= {
        "wayPoints": [
            {"latitude": 3, "longitude": 0},
            {"latitude": 1.5, "longitude": 0},
        ]
    }
    fiber |= {
        "name": "fiber",
        "status": "OK",
        "type": 1,
        "latitude": 0,
        "longitude": 0,
        "length": 0,
    }
    assert imported[f"{PROJECT_PATH}/fibers"] == [
        fiber | dict.fromkeys(["id", "order", "segment"])
    ]


def test_vlan_payloads(imported):
    assert imported["ispmanager/vlan"] == [
        {
            "name": "Internet",
            "vid": "270",
            "cos": "1",
            "serviceType": "INTERNET",
            "remarks": "",
        },
        {
            "name": "Gestion",
            "vid": "9",
            "cos": None,
            "serviceType": "MANAGEMENT",
            "remarks": "",
        },
    ]


def test_router_service_payload(imported):
    lan = {
        "lanIpAddress": "10.0.0.1",
        "dhcpServerStart": "",
        "dhcpServerEnd": "192.168.1.254",
        "networkPrefixSize": 24,
    }
    lan |= {"dhcpEnabled": True, "leasedTime": 86400, "dnsProxyEnabled": True}
    wan = {
        "wanType": "PPPOE",
        "addressProtocolCombination": "IPv4_AND_IPv6",
        "dnsProxyAddressProtocol": "DISABLED",
        "dnsList": [],
    }
    shared_settings = {
        "wifiChannel": "AUTO",
        "wifiSecurityType": "WPA_WPA2_PSK",
        "wpaVersion": "AUTO",
    }
    band_keys = (
        "wifiIndex",
        "wifiRegion",
        "wifiMode",
        "wifiChannelWidth",
        "wpaEncryption",
    )
    wifi = {
        "wifi2G": shared_settings
        | dict(zip(band_keys, (1, "UNITED_STATES", "B_G_N", "_20", "AES"))),
        "wifi5G": shared_settings
        | dict(zip(band_keys, (2, "ARGENTINA", "AC", "_80", "AES_TKIP"))),
    }
    service = {
        "name": "FAST",
        "vlanId": 31,
        "maxUpstream": "10",
        "maxDownstream": "100",
        "ports": [1, 2, 3, 4],
    }
    service |= {
        "bridgeService": {"enabled": False},
        "routerService": {"lan": lan, "wan": wan, "wifi": wifi},
    }
    assert imported["ispmanager/internet-service"] == [service]


def test_services_use_vlan_ids_created_in_same_mode(spark, data, out, wire):
    def assign_id_from_vlan_tag(request):
        return Reply(
            201, f'{{"id":9{request.ref}}}' if request.path.endswith("vlan") else None
        )

    data_dir = data(**build_small_network(target_vlans=[]))
    for handler, vlan_ids in (
        (lambda _: Reply(503), []),
        (assign_id_from_vlan_tag, [9270]),
    ):
        run_import(
            spark,
            data_dir,
            Run(str(out), transport=wire.transport(handler)),
            ["servico"],
        )
        assert [
            payload["vlanId"] for payload in wire.documents() if "vlanId" in payload
        ] == vlan_ids


def test_bridge_payload_has_empty_list_as_router_service(spark, data, wire):
    migrate_internet_services(
        spark,
        data(**build_small_network(reservation_pppoe=[])),
        Run(transport=wire.transport()),
    )
    (service,) = wire.documents()
    assert (service["bridgeService"], service["routerService"]) == (
        {"enabled": True},
        [],
    )


def test_package_payload(imported):
    package = {
        "name": "FAST",
        "internetServiceId": 41,
        "managementVlanId": 32,
        "category": "RESIDENTIAL",
    }
    assert imported["ispmanager/servicepackage"] == [
        package | {"servicesType": ["ROUTER", "WIFI"], "enabled": "true"}
    ]


def test_activation_payload(imported):
    radio = dict.fromkeys(
        ["wifiMode", "wifiChannel", "wifiSecurityType", "wpaVersion", "wpaEncryption"]
    )
    radio |= {"wifiIndex": 1, "wifiRegion": "BRAZIL", "wifiChannelWidth": "_20"}
    wifi = {
        "ssid2G": "home",
        "ssid5G": "home_5G",
        "password2G": "fake-wifi",
        "password5G": "fake-wifi",
    }
    assert imported["ispmanager/activity"] == [
        {
            "contract": "007",
            "oltId": 11,
            "onuDescription": "A" * 27 + " bñ",
            "osNumber": None,
            "servicePackageId": 45,
            "router": {
                "authentication": "AUTO",
                "password": "fake-pppoe",
                "username": "ana",
            },
            "wifi": wifi | {"wifiParameters2G": radio, "wifiParameters5G": None},
            "telephonies": [
                {"password": "fake-line-2", "telNumber": "556", "username": "556"}
            ],
        }
    ]


def test_log_records_every_post_with_secrets_masked(imported):
    out_dir = imported["run"].out_dir
    for section, _, _, sent_count, _ in imported["counts"]:
        entries = read_log(out_dir, section)
        assert (
            sum(
                entry["outcome"] == "ACCEPTED" and "id" in json.loads(entry["reply"])
                for entry in entries
            )
            == sent_count
        )
        assert "fake-" not in str(entries)
    assert json.loads(read_log(out_dir, "OLTs_ONUs")[0]["context"]) == {
        "latitude": "-31.4",
        "longitude": None,
        "readCommunity": "***",
    }
    assert [json.loads(entry["context"]) for entry in read_log(out_dir, "Project")] == [
        {"id": 7, "name": "Town"}
    ]


def test_rerunning_completed_import_is_idempotent(spark, imported):
    entries_before = read_log(imported["run"].out_dir, "*")
    assert (
        rows(run_import(spark, imported["data"], imported["run"])) == imported["counts"]
    )
    assert imported["wire"].requests() == []
    assert read_log(imported["run"].out_dir, "*") == entries_before


def test_monitoring_jobs_read_call_log_written_by_import(spark, imported):
    out_dir = imported["run"].out_dir
    inventory = Inventory(spark, out_dir)
    inventory.check_schemas(["api_log"])
    calls = rows(inventory["api_log"])
    assert len({call[0] for call in calls}) == len(calls) == 11 and "fake-" not in str(
        calls
    )
    assert {row.run_id for row in summarize_runs(spark, out_dir).collect()} == {
        20240318120000
    }
    assert upsert_id_ledger(spark, out_dir).count() == 10
    assert rows(stream_delivery_state(spark, out_dir).groupBy("state").count()) == [
        ("DELIVERED", 10)
    ]


def test_restart_logs_no_duplicate_calls_and_later_run_appends(spark, data, out):
    data_dir = data(
        target_projects=[{"id": 7}],
        nap=[{"id_nap": 1, "codigo": "A"}, {"id_nap": 2, "codigo": ""}],
    )
    for day, rejected_posts in ((1, 1), (1, 1), (2, 2)):
        counts_df = record_import_calls(
            spark, data_dir, Run(str(out), datetime(2025, 1, day))
        )
        assert rows(counts_df) == [("ctos", "", rejected_posts, 0), ("ctos", "A", 1, 1)]
    distinct_counts_df = Inventory(spark, str(out))["api_log"].selectExpr(
        "count(DISTINCT call_id)", "count(DISTINCT run_id)"
    )
    assert rows(distinct_counts_df) == [(3, 2)]


def test_unresolved_rows_are_logged_but_not_sent(spark, data, out, wire):
    empty_tables = dict.fromkeys(
        ["target_onu_types", "target_vlans", "target_olts", "splitter"], []
    )
    data_dir = data(**build_small_network(vlan=[{"id": 1, "vlan": 5}], **empty_tables))
    run_import(
        spark,
        data_dir,
        Run(str(out), transport=wire.transport()),
        ["onu", "fibra", "servico", "pacote", "ativacao"],
    )
    assert {request["path"] for request in wire.requests()} == {"ispmanager/vlan"}
    assert sorted(
        entry["hold_reason"]
        for entry in read_log(out, "*")
        if entry.get("outcome") == "HELD"
    ) == [
        "NO_MANAGEMENT_VLAN",
        "NO_SOURCE_PATH",
        "UNKNOWN_MODEL",
        "UNKNOWN_OLT",
        "UNKNOWN_VLAN",
    ]
    assert rows(
        spark.read.parquet(str(out / "quarantine" / "onus" / "*")).select(
            "id_reservation_onu"
        )
    ) == [(1,)]


@pytest.mark.parametrize(
    "job", [migrate_olts, migrate_ctos, diagnose_fibers, migrate_whole_network]
)
def test_job_only_logs_warning_without_valid_project(spark, data, out, wire, job):
    data_dir = data(**build_small_network(target_projects=[{"id": 0}, {"id": 7}]))
    assert job(spark, data_dir, Run(str(out), transport=wire.transport())).count() == 0
    assert wire.requests() == [] and [path.name for path in out.iterdir()] == ["logs"]
    assert len(read_log(out, "WARNING")) == 1


def test_invalid_modes_and_schemas_are_rejected_before_any_write(spark, tmp_path, out):
    data_dir = write_tables(tmp_path, **build_small_network())
    with pytest.raises(ValueError, match="Choose modes"):
        run_import(spark, data_dir, Run(str(out)), ["olt", "oltt"])
    spark.range(1).write.parquet(f"{data_dir}/vlan.parquet")
    with pytest.raises(InputValidationError, match="vlan.nombre"):
        run_import(spark, data_dir, Run(str(out)))
    assert not out.exists()


def test_later_run_retries_only_failed_and_rejected_requests(
    spark, data, out, wire, caplog
):
    def fail_n1_and_reject_n2(request):
        if '"N1"' in request.body:
            raise TimeoutError("no answer")
        return Reply(500, "<html>") if '"N2"' in request.body else accept_all(request)

    data_dir = data(
        **build_small_network(nap=[{"id_nap": n, "codigo": f"N{n}"} for n in range(5)])
    )
    migrate_ctos(
        spark, data_dir, Run(str(out), transport=wire.transport(fail_n1_and_reject_n2))
    )
    assert len(wire.requests()) == 5 and "has not accepted 2 document(s)" in caplog.text
    failures = {
        (entry["ref"], entry["outcome"], entry["error"])
        for entry in read_log(out, "CTOs")
        if entry["status"] != 201
    }
    assert failures == {
        ("N1", "FAILED", "TimeoutError: no answer"),
        ("N2", "REJECTED", None),
    }
    migrate_ctos(
        spark, data_dir, Run(str(out), datetime(2025, 1, 1), transport=wire.transport())
    )
    assert [payload["name"] for payload in wire.documents()] == ["N1", "N2"]


def test_restart_after_crash_sends_only_uncommitted_requests(spark, data, out, wire):
    requests_dir = wire.folder

    def crash_after_30_requests(request):
        if len(list(requests_dir.iterdir())) > 30:
            raise SystemExit("executor lost")
        return accept_all(request)

    data_dir = data(
        reservation_onu=[{"id_reservation_onu": n, "mac": MAC} for n in range(40)]
    )
    with pytest.raises(Exception, match="executor lost"):
        post_documents(
            spark,
            data_dir,
            Run(
                str(out),
                transport=wire.transport(
                    crash_after_30_requests, 1, calls_per_commit=10
                ),
            ),
        )
    wire.requests()
    committed_keys = {
        row.doc_key
        for row in spark.read.parquet(str(out / "replies" / "registrations")).collect()
    }
    replies_df = post_documents(
        spark, data_dir, Run(str(out), transport=wire.transport())
    )
    resent_keys = [request["key"] for request in wire.requests()]
    assert (
        committed_keys
        and committed_keys.isdisjoint(resent_keys)
        and len(committed_keys) + len(resent_keys) == 40
    )
    assert rows(replies_df) == [(n, MAC, 201, "ACCEPTED", None) for n in range(40)]
    assert wire.requests() == []


def test_retried_task_repeats_posts_but_stores_each_reply_once(spark, data, out, wire):
    def crash_on_first_attempt(request):
        if request.key.endswith(":7}") and TaskContext.get().attemptNumber() == 0:
            raise SystemExit("executor lost")
        return accept_all(request)

    data_dir = data(
        reservation_onu=[{"id_reservation_onu": n, "mac": MAC} for n in range(20)]
    )
    post_documents(
        spark, data_dir, Run(str(out), transport=wire.transport(crash_on_first_attempt))
    )
    digests = [Request(**request).digest() for request in wire.requests()]
    assert (
        len(digests)
        > len(set(digests))
        == spark.read.parquet(str(out / "replies" / "registrations")).count()
        == 20
    )


def test_pagination_is_applied_before_join_fan_out(spark, data, wire):
    naps = [
        {"id_nap": 1, "codigo": "Ñ 1"},
        {"id_nap": 2, "codigo": "Ñ 1"},
        {"id_nap": 3, "codigo": "B"},
    ]
    network = build_small_network(
        nap=naps,
        target_onus=[ONU | {"name": "other"}, ONU | {"id": 61}, ONU | {"id": 62}],
    )
    network["reservation_onu"] = [
        RESERVATION | {"id_reservation_onu": n} for n in (3, 2, 1)
    ]
    network["target_ctos"].insert(0, {"project_id": 7, "id": 49, "name": "first"})
    config = Run(page=Page(1, 1), transport=wire.transport())
    run_import(spark, data(**network), config, ["cto", "onu", "fibra", "ativacao"])
    assert [json.loads(request["key"]) for request in wire.requests()] == [
        *({"cto_id": 50, "id_reservation_onu": n} for n in (1, 2, 3)),
        {"id_nap": 3},
        {"id_reservation_onu": 2, "login": "ana", "login_no": 1},
        {"onu_id": 61, "mac": MAC, "output_port_id": 600},
    ]


@pytest.fixture
def two_outlets():
    """Return the small network with a second cross port that maps to target port 510."""
    network = build_small_network()
    network["cross_port"].append(
        {"id_cross_port": 2, "id_splitter_salidas": 1, "id_troncales_nap": 2}
    )
    network["troncales_nap"].append({"id_troncales_nap": 2, "id_nap_salidas": 2})
    network["nap_salidas"].append({"id_nap_salidas": 2, "id_nap": 1, "salida": 11})
    return network


def test_duplicate_mac_produces_one_fiber_with_all_ports_and_last_input(
    spark, data, wire, two_outlets
):
    two_outlets["reservation_onu"].insert(
        0, RESERVATION | {"id_reservation_onu": 2, "id_cross_port": 2}
    )
    migrate_fibers(spark, data(**two_outlets), Run(transport=wire.transport()))
    (fiber,) = wire.documents()
    assert [fiber_port["name"] for fiber_port in fiber["ports"]] == [
        "SP output port 1",
        "SP output port 10",
        "pon 0",
    ]
    assert fiber["input"] == 510


def test_onus_selected_by_mac_use_only_their_own_paths(
    spark, data, out, wire, two_outlets
):
    two_outlets["reservation_onu"].append(
        RESERVATION | {"id_reservation_onu": 2, "id_cross_port": 2, "mac": "B"}
    )
    two_outlets["target_onus"].append(ONU | {"id": 61, "name": "B"})
    data_dir = data(**two_outlets)
    for macs, expected in ((f"B, {MAC},nobody", [("B", 510)]), (MAC, [(MAC, 501)])):
        fibers_df = migrate_fibers_for_macs(
            spark, data_dir, Run(str(out), macs=macs, transport=wire.transport())
        )
        assert rows(fibers_df.select("mac", "input_port_id")) == expected
        assert [fiber["input"] for fiber in wire.documents()] == [expected[0][1]]


def test_fibers_include_all_ports_when_mac_has_hundreds_of_reservations(spark, data):
    def validate_port_count(request):
        return Reply(201 if len(json.loads(request.body)["ports"]) == 709 else 422)

    network = build_small_network(target_onus=[ONU | {"id": n} for n in range(708)])
    network["reservation_onu"] = [
        RESERVATION | {"id_reservation_onu": n} for n in range(708)
    ]
    data_dir = data(**network)
    counts_df = run_import(
        spark,
        data_dir,
        Run(f"{data_dir}/out", transport=RestTransport(validate_port_count)),
        ["fibra"],
    )
    assert rows(counts_df.select("sent", "held")) == [(708, 0)]
    assert rows(
        spark.read.parquet(f"{data_dir}/out/replies/fibers").groupBy("status").count()
    ) == [(201, 708)]


def test_only_failed_fiber_is_retried_when_two_share_an_onu_id(
    spark, data, out, wire, two_outlets
):
    def reject_output_601(request):
        return (
            Reply(500)
            if json.loads(request.body)["output"] == 601
            else accept_all(request)
        )

    two_outlets["reservation_onu"].append(
        RESERVATION | {"id_reservation_onu": 2, "id_cross_port": 2, "mac": "B"}
    )
    two_outlets["target_onus"].append(ONU | {"name": "B", "ports": [{"id": 601}]})
    data_dir = data(**two_outlets)
    for handler, expected_outputs in (
        (reject_output_601, [600, 601]),
        (accept_all, [601]),
    ):
        migrate_fibers(
            spark, data_dir, Run(str(out), transport=wire.transport(handler))
        )
        assert [fiber["output"] for fiber in wire.documents()] == expected_outputs


def test_accounts_are_not_reactivated_when_ids_change(spark, data, out, wire):
    initial_usernames = ["bea", "bea", "eva"]
    for day, usernames, expected in (
        (1, initial_usernames, initial_usernames),
        (2, ["ana", *initial_usernames], ["ana"]),
    ):
        accounts = [
            {"id": n, "id_usuario": 1, "username": name}
            for n, name in enumerate(usernames)
        ]
        config = Run(str(out), datetime(2025, 1, day), transport=wire.transport())
        migrate_activations(
            spark, data(**build_small_network(reservation_pppoe=accounts)), config
        )
        assert [
            activation["router"]["username"] for activation in wire.documents()
        ] == expected


def test_fiber_diagnoses_are_logged(spark, data, out):
    diagnose_fibers(spark, data(**build_small_network(target_ctos=[])), Run(str(out)))
    assert [
        json.loads(entry["diagnosis"])["status"] for entry in read_log(out, "FIBERs")
    ] == ["CTO_NOT_FOUND"]


def test_fingerprint_challenge_is_answered_once_regardless_of_status(spark, data, wire):
    migrate_olts(
        spark,
        data(**build_small_network()),
        Run(transport=wire.transport(lambda _: Reply(200, '{"fingerprint":"F"}'))),
    )
    assert sorted(
        str(payload["sshParameters"]["fingerprint"]) for payload in wire.documents()
    ) == ["F", "None"]


def test_olt_is_retried_after_failed_challenge_response(spark, data, out, wire):
    def challenge_then_fail(request):
        return (
            Reply(500) if '"F"' in request.body else Reply(200, '{"fingerprint":"F"}')
        )

    data_dir = data(**build_small_network())
    for handler, expected_posts in (
        (challenge_then_fail, 2),
        (accept_all, 2),
        (accept_all, 0),
    ):
        migrate_olts(spark, data_dir, Run(str(out), transport=wire.transport(handler)))
        assert len(wire.requests()) == expected_posts


def test_spark_job_count_is_independent_of_commit_interval(spark, data, tmp_path, wire):
    data_dir = data(
        reservation_onu=[{"id_reservation_onu": n, "mac": MAC} for n in range(50)]
    )
    job_counts = []
    for num_commits in (5, 50):
        out_dir = tmp_path / f"{num_commits} commits"
        spark.sparkContext.setJobGroup(out_dir.name, out_dir.name)
        config = Run(
            str(out_dir),
            transport=wire.transport(concurrency=1, calls_per_commit=50 // num_commits),
        )
        replies_df = post_documents(spark, data_dir, config)
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(out_dir.name))
        )
        assert replies_df.count() == len(wire.requests()) == 50
        assert len(list(out_dir.glob("replies/registrations/*/task-*"))) == num_commits
    assert job_counts[0] == job_counts[1]


def test_retried_task_skips_committed_requests(spark, data, wire):
    requests_dir = wire.folder

    def crash_on_eighth_request(request):
        if len(list(requests_dir.iterdir())) == 8:
            raise SystemExit("executor lost")
        return accept_all(request)

    data_dir = data(
        reservation_onu=[{"id_reservation_onu": n, "mac": MAC} for n in range(20)]
    )
    config = Run(
        f"{data_dir}/out",
        transport=wire.transport(crash_on_eighth_request, 1, calls_per_commit=3),
    )
    post_documents(spark, data_dir, config)
    assert (
        len(wire.requests()),
        spark.read.parquet(f"{data_dir}/out/replies/registrations").count(),
    ) == (22, 20)


def test_live_run_rejects_output_directory_of_dry_run(spark, data, out, wire):
    data_dir = data(**build_small_network())
    migrate_olts(spark, data_dir, Run(str(out)))
    with pytest.raises(ValueError, match="rehearsal"):
        migrate_olts(spark, data_dir, Run(str(out), transport=wire.transport()))


def test_logged_challenges_are_answered_once_even_on_failure(spark, data, out, wire):
    request = {
        "snmpV3Parameters": None,
        "extra": [1, {"a": None}],
        "sshParameters": {"password": "fake-ssh"},
    }
    challenge = make_api_call(
        1,
        resource="olt",
        status=428,
        request=json.dumps(request),
        body='{"fingerprint":"F"}',
    )
    data_dir = data(api_log=[challenge] * 2)
    config = Run(str(out), transport=wire.transport(lambda _: Reply(500)))
    for _ in range(2):
        answer_fingerprint_challenges(spark, data_dir, config)
    assert wire.documents() == [
        request | {"sshParameters": {"password": "fake-ssh", "fingerprint": "F"}}
    ]


def test_resume_from_call_log_sends_each_pending_mac_once(spark, data, out, wire):
    macs = [MAC, "done", "failed", "new", "new"]
    reservations = [
        RESERVATION | {"id_reservation_onu": n, "mac": mac}
        for n, mac in enumerate(macs)
    ]
    calls = [
        make_api_call(1, ref="done"),
        make_api_call(2, 1, ref="done", status=500),
        make_api_call(3, ref="failed", status=None),
    ]
    data_dir = data(**build_small_network(reservation_onu=reservations, api_log=calls))
    for day in (1, 2):
        resume_onu_load(
            spark,
            data_dir,
            Run(str(out), datetime(2025, 1, day), transport=wire.transport()),
        )
    assert [payload["macAddress"] for payload in wire.documents()] == ["failed", "new"]


def test_network_migration_uses_ids_from_earlier_stages_and_resumes(
    spark, data, out, wire
):
    def reject_ctos(request):
        return Reply(503) if request.path.endswith("ctos") else accept_and_echo(request)

    def migrate_and_count_accepted(transport):
        return {
            row.section: row.accepted
            for row in migrate_whole_network(
                spark, data_dir, Run(str(out), transport=transport)
            ).collect()
        }

    def read_first_created(resource):
        replies_df = (
            spark.read.parquet(str(out / "replies" / resource))
            .filter("status = 201")
            .orderBy("doc_key")
        )
        return json.loads(replies_df.first().body)

    data_dir = data(**build_small_network())
    service_counts = {
        "OLTs_ONUs": 1,
        "VLAN": 2,
        "SERVICO_INTERNET": 1,
        "SERVICO_PACOTE": 1,
        "CENTRAL_ATIVACAO": 1,
    }
    assert migrate_and_count_accepted(wire.transport(reject_ctos)) == service_counts | {
        "CTOs": 0,
        "ONUs": 0,
        "FIBERs": 0,
    }
    wire.requests()
    assert migrate_and_count_accepted(
        wire.transport(accept_and_echo)
    ) == service_counts | {"CTOs": 2, "ONUs": 1, "FIBERs": 1}
    assert len(wire.requests()) == 4
    assert (
        read_first_created("fibers")["input"]
        == read_first_created("ctos")["splitters"][0]["ports"][2]["id"]
    )
    assert (
        read_first_created("fibers")["output"]
        == read_first_created("onus")["ports"][0]["id"]
    )
    assert (
        read_first_created("activity")["servicePackageId"]
        == read_first_created("servicepackage")["id"]
    )
    assert (
        read_first_created("activity")["wifi"]["wifiParameters5G"]
        == read_first_created("internet-service")["routerService"]["wifi"]["wifi5G"]
    )


def test_network_migration_resolves_ports_despite_duplicate_macs_and_codes(
    spark, data, wire, two_outlets
):
    two_outlets["splitter"] = [
        {"id_splitter": n, "codigo": "SP", "id_armario": 1, "salidas": 16 * n}
        for n in range(3)
    ]
    two_outlets["reservation_onu"].append(
        RESERVATION | {"id_reservation_onu": 2, "id_cross_port": 2}
    )
    migrate_whole_network(
        spark, data(**two_outlets), Run(transport=wire.transport(accept_and_echo))
    )
    port_names = [
        [fiber_port["name"] for fiber_port in payload["ports"]]
        for payload in wire.documents()
        if "wayPoints" in payload
    ]
    assert sorted(port_names) == [
        ["SP output port 1", "pon 0"],
        ["SP output port 10", "pon 0"],
    ]


def test_network_migration_can_fetch_fields_missing_from_id_only_replies(
    spark, data, tmp_path
):
    def reply_with_id_only(request):
        collection_dir = tmp_path / request.path
        collection_dir.mkdir(parents=True, exist_ok=True)
        if request.method == "GET":
            return Reply(
                200,
                f"[{','.join(path.read_text() for path in collection_dir.iterdir())}]",
            )
        record = accept_and_echo(request).body
        (collection_dir / request.digest()).write_text(record)
        return Reply(201, json.dumps({"id": json.loads(record)["id"]}))

    config = Run(transport=RestTransport(reply_with_id_only, 1))
    summaries = migrate_whole_network(
        spark, data(**build_small_network()), config, refresh_by_fetching
    ).collect()
    assert len(summaries) == 8 and all(
        summary.accepted == summary.documents > 0 for summary in summaries
    )


def test_concurrency_limit_applies_across_loads(spark, data, tmp_path, out):
    def fail_on_concurrent_call(request):
        (tmp_path / "calling").touch(exist_ok=False)
        time.sleep(0.3)
        (tmp_path / "calling").unlink()
        return accept_all(request)

    config = Run(
        str(out), transport=RestTransport(fail_on_concurrent_call, concurrency=1)
    )
    run_import(spark, data(**build_small_network()), config, ["servico", "pacote"])
    assert [entry["outcome"] for entry in read_log(out, "[SV]*")] == ["ACCEPTED"] * 4
