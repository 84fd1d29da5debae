"""Test that incremental tables reach the same final state regardless of input batching, order or duplicates."""

import random
from datetime import timedelta

import pytest

from fibershift.reconciliation.ledger import IdLedger, upsert_id_ledger
from fibershift.reconciliation.onus import merge_onu_snapshot, reconcile_onus
from fibershift.run import Run
from fibershift.statements import expected_sql
from fibershift.storage import Folder
from fibershift.streaming.calls import (
    stream_call_outcomes,
    stream_challenge_pairs,
    stream_delivery_state,
    stream_run_sessions,
)
from fibershift.streaming.feed import Feed
from fibershift.streaming.onus import stream_onu_documents
from tests.awkward import generate_edge_case_tables
from tests.network import MAC, ONU, build_small_network
from tests.support import (
    START_TIME,
    append_parquet_file,
    assert_same_table,
    make_api_call,
    query,
    rows,
)


def delete_last_checkpoint_commit(output_dir):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    last_commit = max(output_dir.glob("*/progress/commits/[0-9]"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize(
    "job",
    [
        stream_call_outcomes,
        stream_delivery_state,
        stream_challenge_pairs,
        stream_run_sessions,
    ],
)
def test_call_streams_handle_out_of_order_events_duplicates_and_restart(
    spark, data, out, job
):
    calls = generate_edge_case_tables()["api_log"]
    random.Random(1).shuffle(calls)
    data_dir = data(api_log=calls[:500])
    job(spark, data_dir, str(out))
    delete_last_checkpoint_commit(out)
    append_parquet_file(data_dir, "api_log", calls[500:900])
    append_parquet_file(data_dir, "api_log", calls[900:] + calls[:50])
    result = job(spark, data_dir, str(out), Feed(files_per_batch=1)).toArrow()
    assert_same_table(result, query(data_dir, expected_sql("streaming", job.__name__)))


def test_late_call_merges_two_sessions(spark, data, out):
    data_dir = data(api_log=[make_api_call(1, 0), make_api_call(2, 10)])
    assert stream_run_sessions(spark, data_dir, str(out)).count() == 2
    append_parquet_file(data_dir, "api_log", [make_api_call(3, 5)])
    assert rows(stream_run_sessions(spark, data_dir, str(out))) == [
        (1, START_TIME, START_TIME + timedelta(minutes=10), 3, 3)
    ]


def test_challenge_matches_response_within_ten_minutes(spark, data, out):
    host_fields = {"resource": "olt", "ref": "192.0.2.1"}
    data_dir = data(
        api_log=[make_api_call(1, 3, body='{"fingerprint":"F"}', **host_fields)]
    )
    assert [
        row[:2] for row in rows(stream_challenge_pairs(spark, data_dir, str(out)))
    ] == [(1, None)]
    response_fields = {
        "request": '{"sshParameters":{"fingerprint":"F"}}',
        **host_fields,
    }
    append_parquet_file(
        data_dir,
        "api_log",
        [
            make_api_call(n, minute, **response_fields)
            for n, minute in enumerate((3, 13, 13.001), 2)
        ],
    )
    assert [
        row[:2] for row in rows(stream_challenge_pairs(spark, data_dir, str(out)))
    ] == [(1, 3)]


def test_streamed_reservations_are_written_exactly_once_as_ready_or_held(
    spark, data, out
):
    tables = generate_edge_case_tables()
    reservations = tables.pop("reservation_onu")
    data_dir = data(reservation_onu=reservations[:200], **tables)
    stream_onu_documents(spark, data_dir, Run(str(out)))
    delete_last_checkpoint_commit(out)
    append_parquet_file(data_dir, "reservation_onu", reservations[200:])
    result_df = stream_onu_documents(spark, data_dir, Run(str(out)))
    assert_same_table(
        result_df.toArrow(),
        query(data_dir, expected_sql("streaming", "stream_onu_documents")),
    )
    ready_df = spark.read.parquet(str(out / "onu_documents" / "ready")).filter(
        "request LIKE '%macAddress%'"
    )
    assert rows(ready_df.select(*result_df.columns)) == rows(
        result_df.filter("status = 'READY'")
    )


def test_ledger_upsert_is_independent_of_batch_order_and_overlap(spark, data, out):
    calls = generate_edge_case_tables()["api_log"]
    for batch in (calls[600:], calls[:700], calls):
        data_dir = data(api_log=batch)
        ledger_df = upsert_id_ledger(spark, data_dir, str(out))
    assert_same_table(
        ledger_df.toArrow(),
        query(data_dir, expected_sql("reconciliation", "upsert_id_ledger")),
    )
    quarantined_df = spark.read.parquet(
        str(out / "id_ledger" / "unreadable_replies")
    ).select("call_id")
    assert quarantined_df.count() == quarantined_df.distinct().count() > 0


def test_interrupted_merge_preserves_previous_ledger_and_completes_on_rerun(
    spark, data, out
):
    data_dir = data(
        api_log=[
            make_api_call(1, ref=MAC, body='{"id":10}'),
            make_api_call(2, 60, ref=MAC, body='{"id":20}'),
        ]
    )
    merged_rows = rows(upsert_id_ledger(spark, data_dir, str(out)))
    max((out / "id_ledger" / "entries").glob("part=*/_SUCCESS")).unlink()
    assert rows(
        IdLedger(Folder(spark, str(out / "id_ledger")))
        .read()
        .select("target_id", "distinct_ids")
    ) == [(10, 1)]
    assert rows(upsert_id_ledger(spark, data_dir, str(out))) == merged_rows
    assert [(row[2], row[-1]) for row in merged_rows] == [(20, 2)]


def test_daily_merge_reads_only_its_own_partition(spark, data, out):
    upsert_id_ledger(
        spark,
        data(
            api_log=[
                make_api_call(n, 1440 * n, ref=MAC, body='{"id":10}') for n in range(18)
            ]
        ),
        str(out),
    )
    ledger = IdLedger(Folder(spark, str(out / "id_ledger")))
    day_partition = ledger.receipts.parts()[0].children("day=")[-1]
    assert [
        day_partition.name in file
        for file in ledger.totals_of(day_partition).inputFiles()
    ] == [True]
    assert rows(ledger.read().select("call_id", "accepted_posts", "distinct_ids")) == [
        (17, 18, 1)
    ]


def test_snapshot_retains_merged_changes_and_ignores_stale_updates(spark, data, out):
    def merge(*calls):
        merged_df = merge_onu_snapshot(
            spark, data(**build_small_network(api_log=calls)), str(out)
        )
        latest_partition = max((out / "onu_snapshot").glob("part=*"))
        return rows(merged_df), rows(
            spark.read.parquet(str(latest_partition)).select("id", "ports")
        )

    rename_call = make_api_call(2, 9, body='{"id":60,"name":"new"}')
    expected = [(60, "new", None, None, 600, "UPDATED")], [(60, ONU["ports"])]
    assert merge(rename_call, make_api_call(3, body='{"id":"60"}')) == expected
    assert merge(rename_call) == expected
    assert merge(make_api_call(1, body='{"id":60,"name":"old"}')) == expected
    assert rows(
        spark.read.parquet(str(out / "unreadable_onu_replies")).select("call_id")
    ) == [(3,)]


def test_onu_changes_are_partitioned_by_action(spark, data, out):
    reconcile_onus(
        spark,
        data(**build_small_network(target_onus=[ONU, ONU | {"id": 61}])),
        str(out),
    )
    assert {path.name for path in out.glob("onu_changes/*/action=*")} == {
        "action=UPDATE",
        "action=DELETE_COPY",
    }
