from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from fibershift.session import overridden, get_checkpoint_dir, create_small_df
from fibershift.sinks.call_log import CallLog
from fibershift.sinks.delivery import ReplyTable, sink_rest
from fibershift.sinks.rehearsal import accept_all
from fibershift.sinks.transport import RestTransport
from fibershift.sources.resources import VLANS
from fibershift.storage import BatchTable, Folder, UpsertTable, resolve_output_folder
from tests.support import rows


def test_committed_folder_is_not_overwritten(spark, out):
    folder = Folder(spark, str(out))
    folder.store(spark.range(2))
    assert rows(folder.store(spark.range(5))) == [(0,), (1,)]
    assert rows(folder.store(lambda: pytest.fail("built again"))) == [(0,), (1,)]


def test_incomplete_folder_is_quarantined_not_deleted(spark, out):
    (out / "table").mkdir(parents=True)
    (out / "table" / "half.parquet").write_text("cut off")
    assert rows(Folder(spark, str(out / "table")).store(spark.range(1))) == [(0,)]
    assert [
        path.read_text() for path in out.glob("_incomplete-table-*/half.parquet")
    ] == ["cut off"]


def test_read_ignores_partition_from_failed_write(spark, out):
    table = BatchTable(Folder(spark, str(out)), "id bigint")
    table.append(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(5).selectExpr("if(id = 4, raise_error('stopped'), id) AS id")
        )
    assert rows(table.read()) == rows(table.newest()) == [(0,)]
    table.append(spark.range(7, 8))
    assert rows(table.read()) == [(0,), (7,)]


def test_upsert_replaces_all_rows_for_matching_keys_across_full_rewrites(spark, out):
    batches = [
        [("a", 1), ("a", 2), ("b", 1)],
        [("c", 1)],
        [("a", 3)],
        [],
        [("c", 2), ("c", 3)],
    ]
    batch_dfs = [
        create_small_df(spark, batch, "key string, n int") for batch in batches
    ]
    table = UpsertTable(
        Folder(spark, str(out)), batch_dfs[0].schema, ["key"], full_every=3
    )
    for batch_no, batch_df in enumerate(batch_dfs):
        table.upsert(batch_df, batch_no)
        assert rows(table.changed_in(batch_no)) == batches[batch_no]
    table.upsert(batch_dfs[0], 4)
    assert rows(table.read()) == [("a", 3), ("b", 1), ("c", 2), ("c", 3)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "part=000000003",
        "part=000000004",
    }


def test_batch_is_visible_only_after_all_earlier_batches_are_committed(spark, out):
    table = UpsertTable(
        Folder(spark, str(out)), spark.range(0).schema, ["id"], full_every=3
    )
    for batch_no in (0, 2):
        table.upsert(spark.range(batch_no, batch_no + 1), batch_no)
    assert rows(table.read()) == [(0,)]
    table.catch_up(8, lambda batch_no: spark.range(batch_no, batch_no + 1))
    assert rows(table.read()) == rows(spark.range(8))


def test_default_output_path_is_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        resolve_output_folder(spark, None).path for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        get_checkpoint_dir(spark)
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster)


def test_overridden_config_is_restored_after_exception(spark):
    with pytest.raises(KeyError), overridden(
        spark, {"spark.sql.caseSensitive": "true", "spark.sql.shuffle.partitions": "3"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.caseSensitive"),
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == ("false", "8")


def test_outbox_replies_and_call_log_are_zstd_compressed_and_readable_by_pyarrow(
    spark, out
):
    folder = Folder(spark, str(out))
    columns = (
        "string(id) AS doc_key",
        "'V' AS ref",
        "to_json(struct(id)) AS request",
        "'{}' AS context",
    )
    outbox = (folder / "outbox").store(
        spark.range(5, numPartitions=1).selectExpr(*columns)
    )
    replies = ReplyTable(folder, VLANS.name, "2024-03-18-12-00-00")
    sink_rest(
        outbox, VLANS.path(), RestTransport(accept_all, calls_per_commit=2), replies
    )
    CallLog(folder).record(VLANS, replies)
    for table in ("outbox", "replies", "api_log.parquet"):
        files = [pq.ParquetFile(path) for path in (out / table).rglob("*.parquet")]
        assert {file.metadata.row_group(0).column(0).compression for file in files} == {
            "ZSTD"
        }
        requests = [
            request for file in files for request in file.read()["request"].to_pylist()
        ]
        assert sorted(requests) == [f'{{"id":{n}}}' for n in range(5)]
