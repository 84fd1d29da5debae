"""Tests for report and log output files, verified with independent parsers. All credentials are fake."""

import gzip
import json
import random
from decimal import Decimal

import pytest
from fibershift.reports.dumps import dump_live_onus, export_dynamic_records
from fibershift.run import Run
from fibershift.sinks.audit_log import RunLog, write_audit_log
from fibershift.sinks.transport import Reply, RestTransport
from fibershift.sources.responses import parse_target_responses
from fibershift.storage import Folder
from tests.network import build_small_network
from tests.support import make_api_call, query, read_csv, read_log, rows

RUN_TIMESTAMP = "2024-03-18-12-00-00"


@pytest.mark.parametrize(
    ("bodies", "header", "records"),
    [
        (
            [
                [{"z": 1, "a": 'x,"\n'}, '{"no":1}'],
                [{"A": [1, {"b": None}], "a": None, "a.b`": " ", "z": True}],
            ],
            ["z", "a", "A", "a.b`"],
            [["1", 'x,"\n', "", ""], ["true", "", '[1,{"b":null}]', " "]],
        ),
        ([[{"only": None}, {}, {"only": 1}]], ["only"], [[""], [""], ["1"]]),
    ],
)
def test_records_with_different_schemas_share_one_header(
    spark, data, out, bodies, header, records
):
    calls = [
        make_api_call(n, method="GET", body=json.dumps(body))
        for n, body in enumerate(bodies)
    ]
    export_dynamic_records(spark, data(api_log=calls[::-1] * 2), Run(str(out)))
    assert read_csv(out / "reports" / f"fetched_onus_{RUN_TIMESTAMP}") == (
        header,
        records,
    )


def test_export_preserves_number_formatting(spark, data, out):
    numbers = [
        "0.0001",
        "12345678.5",
        "1234567890123456.7890123",
        "1e400",
        "[1.50,-0.0]",
    ]
    body = (
        "[{"
        + ",".join(f'"n{index}":{number}' for index, number in enumerate(numbers))
        + "}]"
    )
    export_dynamic_records(
        spark, data(api_log=[make_api_call(1, method="GET", body=body)]), Run(str(out))
    )
    assert read_csv(out / "reports" / f"fetched_onus_{RUN_TIMESTAMP}")[1] == [numbers]


def test_parsing_and_masking_handle_duplicate_json_keys(spark, data):
    list_call = make_api_call(
        1, method="GET", body='[{"id":1,"name":"a"},{"id":2,"name":"x","name":"b"}]'
    )
    data_dir = data(
        api_log=[
            list_call,
            make_api_call(2, request='{"password":"fake-1","password":"fake-2"}'),
        ]
    )
    assert rows(
        parse_target_responses(spark.newSession(), data_dir).select("id", "label")
    ) == [(1, "a"), (2, "b")]
    assert json.loads(
        write_audit_log(spark.newSession(), data_dir).first().masked_request
    ) == {"password": "***"}


def test_live_dump_includes_all_fields_from_all_pages(spark, data, out):
    pages = [
        r'[{"id":1,"macAddress":" a,\"b\"\r\n\\ ","x":0,"x":1.50e2,"X":true,"ports":null,"":"#\r"},7,{}]',
        r'[{"sensors":[{"b":null,"a":"\u001f\u00e9"}],"id":-0.0,"X":false,"note":null,"x":1e-7}]',
    ]

    def serve_page(request):
        page_index = int(request.path.removeprefix("ospmanager/projects/7/onus?p="))
        return Reply(200, pages[page_index] if page_index < 2 else "[]")

    cells_df = dump_live_onus(
        spark,
        data(**build_small_network()),
        Run(str(out)),
        RestTransport(serve_page, 2),
        "p={page}",
    )
    first_record = {
        "id": "1",
        "macAddress": ' a,"b"\r\n\\ ',
        "x": "150",
        "X": "1",
        "ports": "null",
        "": "#\r",
    }
    third_record = {
        "sensors": '[{"b":null,"a":"\\u001Fé"}]',
        "id": "0",
        "X": "",
        "note": "",
        "x": "0.0000001",
    }
    assert rows(cells_df) == sorted(
        [
            *((1, *cell) for cell in first_record.items()),
            *((3, *cell) for cell in third_record.items()),
        ]
    )
    (entry,) = read_log(out, "dump_live_onus")
    header, records = read_csv(json.loads(entry["context"])["path"])
    assert header == list(first_record | third_record)
    assert records == sorted(
        [record.get(name, "") for name in header]
        for record in (first_record, {}, third_record)
    )


@pytest.mark.parametrize("network", ["sample_dir", "awkward_dir"])
def test_dump_of_recorded_pages_preserves_all_values(spark, request, network):
    data_dir = request.getfixturevalue(network)
    fetch_predicate = "method = 'GET' AND resource = 'onus' AND status BETWEEN 200 AND 299 AND json_valid(body)"
    bodies = rows(
        query(
            data_dir,
            f"SELECT DISTINCT call_id, body FROM api_log WHERE {fetch_predicate}",
        )
    )
    pages = [
        page
        for _, body in bodies
        if isinstance(page := json.loads(body, parse_float=Decimal), list)
    ]
    records = [record for page in pages for record in page if isinstance(record, dict)]
    expected = {
        (record_no, field): value
        for record_no, record in enumerate(records, 1)
        for field, value in record.items()
    }
    cells = rows(dump_live_onus(spark, data_dir))
    assert [cell[:2] for cell in cells] == sorted(expected) != []
    for record_no, field, text in cells:
        value = expected[record_no, field]
        if isinstance(value, str) or not text:
            assert text == (value or "")
        else:
            assert json.loads(text, parse_float=Decimal) == value


def hidden(value, key=""):
    if value is not None and ("password" in key.lower() or "community" in key.lower()):
        return "***"
    if isinstance(value, dict):
        return {
            name: hidden(nested_value, name) for name, nested_value in value.items()
        }
    return list(map(hidden, value)) if isinstance(value, list) else value


def parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("network", ["sample_dir", "awkward_dir"])
def test_audit_log_masks_all_secrets_and_preserves_other_values(
    spark, request, out, network
):
    data_dir = request.getfixturevalue(network)
    posts = rows(
        query(
            data_dir,
            "SELECT DISTINCT call_id, run_id, ref, status, request FROM api_log WHERE method = 'POST'",
        )
    )
    audit_rows = rows(write_audit_log(spark, data_dir, Run(str(out))).drop("section"))
    for (*source_fields, raw_request), (
        *logged_fields,
        masked_request,
        secret_count,
    ) in zip(posts, audit_rows, strict=True):
        expected = hidden(parse_json_object(raw_request))
        assert (logged_fields, masked_request and json.loads(masked_request)) == (
            source_fields,
            expected,
        )
        assert secret_count == (
            None if expected is None else str(expected).count("***")
        )
    assert len(read_log(out, "*")) == len(posts) and "fake-" not in str(
        read_log(out, "*")
    )


def test_masking_matches_reference_on_random_and_malformed_json(spark, data):
    rng = random.Random(8)
    tokens = [
        "password",
        "COMMUNITY",
        "pass",
        "word",
        '"',
        "\\",
        ":",
        ",",
        "{",
        "]",
        " ",
        "u",
        "ñ",
        "\f",
        "null",
    ]

    def make_string():
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    def make_object(depth):
        return {
            make_string() + str(n) * n: make_value(depth - 1)
            for n in range(rng.randrange(5))
        }

    def make_value(depth):
        if depth and rng.random() < 0.3:
            return rng.choice(
                [
                    make_object(depth),
                    [make_value(depth - 1) for _ in range(rng.randrange(3))],
                ]
            )
        return rng.choice([make_string(), make_string(), None, True, -1.5e-9, 7])

    payloads = [
        json.dumps(make_object(3), indent=rng.choice([None, 0]), ensure_ascii=n % 2)
        for n in range(2000)
    ]
    # Simulate malformed JSON by truncating payloads or appending trailing characters.
    payloads += [payload[: rng.randrange(len(payload))] for payload in payloads[:300]]
    payloads += [payload + make_string() for payload in payloads[:300]]
    audit_df = write_audit_log(
        spark,
        data(
            api_log=[
                make_api_call(n, request=request) for n, request in enumerate(payloads)
            ]
        ),
    )
    for request, (*_, masked_request, secret_count) in zip(
        payloads, rows(audit_df), strict=True
    ):
        expected = hidden(parse_json_object(request))
        assert (masked_request and json.loads(masked_request)) == expected
        assert secret_count == (
            None if expected is None else str(expected).count("***")
        )


def test_replies_are_masked_and_malformed_replies_are_logged_as_null(spark, data, out):
    bodies = ['[{"password":"fake-secret"}]', '{"password":"fake-sec']
    calls = [
        make_api_call(n, resource="elsewhere", body=body)
        for n, body in enumerate(bodies)
    ]
    write_audit_log(spark, data(api_log=calls), Run(str(out)))
    assert {entry["call_id"]: entry["reply"] for entry in read_log(out, "WARNING")} == {
        0: '[{"password":"***"}]',
        1: None,
    }


def test_large_run_log_partition_is_compressed_complete_and_masked(spark, out):
    request = json.dumps(
        {"password": "fake-secret", "ports": [{"status": "AVAILABLE"}] * 20}
    )
    entries_df = spark.range(5_000, numPartitions=2).selectExpr(
        "id AS ref", f"'{request}' AS request"
    )
    RunLog(Folder(spark, str(out)), Run().time).record("CTOs", "sent", entries_df)
    files = list(out.glob("logs/*/section=CTOs/part=sent/part-*"))
    assert sum(file.stat().st_size for file in files) < 5_000 * len(request) / 20
    logged_entries = [
        json.loads(line)
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    expected = [(n, request.replace("fake-secret", "***")) for n in range(5_000)]
    assert (
        sorted((entry["ref"], entry["request"]) for entry in logged_entries) == expected
    )
    assert rows(spark.read.json(str(files[0].parent))) == expected
