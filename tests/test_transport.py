"""Tests for target API calls, using in-process stubs for the network. The auth token is fake."""

import json
import os
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from fibershift.loads.loader import LoadSpec, Loader, build_outbox
from fibershift.run import Run
from fibershift.session import create_small_df
from fibershift.sinks.transport import HttpsSender, Reply, Request, RestTransport
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import ONUS, VLANS
from fibershift.sources.responses import parse_target_responses
from fibershift.sources.rest import fetch_ctos_by_name, scan_rest
from fibershift.sources.schemas import TARGET_TABLES
from fibershift.sources.snapshots import FetchError, fetch_snapshot, snapshot_target
from fibershift.storage import Folder
from tests.network import build_small_network
from tests.support import RequestRecorder, make_api_call, rows


def test_https_sender_reuses_connection_and_reconnects_after_error():
    calls, connected_hosts = [], []

    def connect(host, timeout):
        def request(*args):
            calls.append(args)
            if args[1].endswith("broken"):
                raise ConnectionResetError

        connected_hosts.append(host)
        response = SimpleNamespace(status=201, read=lambda: '{"name":"Ñ"}'.encode())
        return SimpleNamespace(
            request=request, getresponse=lambda: response, close=lambda: None
        )

    sender = HttpsSender("target.example", "fake-token", connect=connect)
    post = Request("POST", "ispmanager/vlan", '{"name":"Ñ"}', "1")
    assert sender(post) == sender(post) == Reply(201, '{"name":"Ñ"}')
    with pytest.raises(ConnectionResetError):
        sender(Request("GET", "broken", None, "2"))
    sender(post._replace(key="3"))
    assert connected_hosts == ["target.example"] * 2
    assert calls[0][:3] == ("POST", "/api/ispmanager/vlan", '{"name":"Ñ"}'.encode())
    assert calls[0][3]["Authorization"] == "fake-token" and "fake-token" not in repr(
        sender
    )
    assert (
        calls[0][3]["Idempotency-Key"]
        == calls[1][3]["Idempotency-Key"]
        != calls[3][3]["Idempotency-Key"]
    )


def test_task_count_is_limited_by_transport_concurrency(spark, out):
    transport = RestTransport(
        lambda _: Reply(200, str(TaskContext.get().partitionId())), concurrency=3
    )
    replies = scan_rest(
        spark.range(100, numPartitions=8),
        "things/{id}",
        transport,
        Folder(spark, str(out)),
    )
    assert rows(replies.select("body").distinct()) == [("0",), ("1",), ("2",)]


def test_each_distinct_key_is_requested_once(spark, tmp_path, out):
    recorder = RequestRecorder(tmp_path)
    keys = create_small_df(
        spark, [(1, "a b"), (1, "a b"), (2, "&"), (None, "x")], "vid int, kind string"
    )
    replies = scan_rest(
        keys,
        "vlan?vid={vid}&serviceType={kind}",
        recorder.transport(),
        Folder(spark, str(out)),
    )
    assert replies.count() == len(replies.collect()) == 2
    assert [request["path"] for request in recorder.requests()] == [
        "vlan?vid=1&serviceType=a+b",
        "vlan?vid=2&serviceType=%26",
    ]


def test_bad_reply_does_not_fail_other_lookups(spark, data):
    bodies = {"found": '[{"id":5},{"id":6}]', "absent": "[]", "cut": '[{"id":'}
    data_dir = data(
        nap=[
            {"id_nap": n, "codigo": code} for n, code in enumerate([*bodies, "silent"])
        ]
    )
    ctos = fetch_ctos_by_name(
        spark,
        data_dir,
        transport=RestTransport(lambda request: Reply(200, bodies[request.key])),
    )
    assert rows(ctos.drop("request_path")) == [
        ("absent", "NOT_FOUND", 0, None),
        ("cut", "UNREADABLE", None, None),
        ("found", "FOUND", 2, 5),
        ("silent", "UNREADABLE", None, None),
    ]


def test_fetched_snapshots_replace_previous_snapshots(spark, data):
    service = {
        "id": 4,
        "bridgeService": {"enabled": False},
        "routerService": {"wifi": {"wifi5G": {"wifiIndex": 2}}},
    }
    bodies = {
        "ospmanager/projects": {"items": [{"id": 9}, {"id": 1}]},
        "ospmanager/projects/9/onus": [
            {"id": 8, "name": "B", "ports": [{"id": 80}]},
            {"id": 2, "name": "A"},
        ],
        "ispmanager/internet-service": {
            "content": [service, {"id": 5, "routerService": []}]
        },
    }
    data_dir = data(target_projects=[{"id": 7}])
    snapshot_target(
        spark,
        RestTransport(
            lambda request: Reply(200, json.dumps(bodies.get(request.path, []))), 1
        ),
        data_dir,
    )
    with pytest.raises(FetchError, match="401"):
        snapshot_target(spark, RestTransport(lambda _: Reply(401, "{}"), 1), data_dir)
    inventory = Inventory(spark, data_dir)
    inventory.check_schemas(TARGET_TABLES)
    assert inventory.project_id == 9
    assert rows(
        inventory["target_onus"].select("pos", "project_id", "name", "ports.id")
    ) == [
        (0, 9, "B", [80]),
        (1, 9, "A", None),
    ]
    assert rows(
        inventory["target_services"].select(
            "id", "router_service.wifi.wifi5g.wifi_index"
        )
    ) == [(4, 2), (5, None)]


def test_paginated_fetch_preserves_record_order(spark, out):
    def get_page(request):
        start = 3 * int(request.path.removeprefix("ospmanager/projects/7/onus?page="))
        return Reply(
            200,
            json.dumps(
                {"content": [{"id": n} for n in range(100, 0, -1)][start : start + 3]}
            ),
        )

    snapshot = fetch_snapshot(
        ONUS, 7, RestTransport(get_page), Folder(spark, str(out)), "page={page}"
    )
    assert [onu_id for _, onu_id in rows(snapshot.select("pos", "id"))] == list(
        range(100, 0, -1)
    )


def test_fetch_raises_when_target_ignores_pagination(spark, out):
    with pytest.raises(FetchError, match="same records"):
        fetch_snapshot(
            ONUS,
            7,
            RestTransport(lambda _: Reply(200, '[{"id":1}]')),
            Folder(spark, str(out)),
            "p={page}",
        )


def test_logged_replies_are_parsed_into_typed_records_or_quarantined(spark, data, out):
    splitters = [{"name": "S", "ports": [{"id": 3, "name": "p"}]}]
    bodies = [
        json.dumps([{"id": 1, "latitude": 2, "splitters": splitters}]),
        "[]",
        '[{"id":',
        None,
    ]
    log = [
        make_api_call(n, method="GET", resource="ctos", status=200, body=body)
        for n, body in enumerate(bodies)
    ]
    parse_target_responses(spark, data(api_log=log * 2), str(out))
    records = spark.read.parquet(str(out / "records"))
    assert rows(records.select("collection", "id", "latitude", "splitters")) == [
        ("ctos", 1, 2.0, splitters)
    ]
    assert rows(
        spark.read.parquet(str(out / "unreadable_replies")).select("call_id")
    ) == [(2,), (3,)]


def get_posting_task_ids(spark, data_dir, num_documents, files, lost_at=None):
    """Post a generated outbox and return the partition ID of the task that sent each document, in key order.

    The task that reaches document key ``lost_at`` crashes on its first attempt.
    """

    def reply_with_partition_id(request):
        task_context = TaskContext.get()
        if request.key == lost_at and task_context.attemptNumber() == 0:
            os._exit(1)
        return Reply(201, str(task_context.partitionId()))

    columns = (
        "string(id) AS doc_key",
        "'V' AS ref",
        "'{}' AS request",
        "'{}' AS context",
    )
    outbox = build_outbox(
        spark.range(num_documents, numPartitions=files).selectExpr(*columns), []
    )
    loader = Loader(
        Inventory(spark, data_dir),
        Run(transport=RestTransport(reply_with_partition_id, calls_per_commit=200)),
    )
    loader.execute(LoadSpec(VLANS, lambda *_: outbox))
    replies = rows(loader.replies(VLANS).read().selectExpr("int(doc_key)", "int(body)"))
    assert [key for key, _ in replies] == list(range(num_documents))
    return [task_id for _, task_id in replies]


def test_balanced_outbox_is_not_shuffled_and_task_retry_does_not_duplicate_replies(
    spark, data
):
    cores = spark.sparkContext.defaultParallelism
    task_ids = get_posting_task_ids(
        spark, data(**build_small_network()), 500 * cores, files=cores, lost_at="450"
    )
    assert [
        len(set(task_ids[start : start + 500]))
        for start in range(0, len(task_ids), 500)
    ] == [1] * cores


def test_skewed_outbox_is_repartitioned_across_all_cores(spark, data):
    cores = spark.sparkContext.defaultParallelism
    assert (
        len(
            set(
                get_posting_task_ids(
                    spark, data(**build_small_network()), 500 * cores, files=1
                )
            )
        )
        == cores
    )
