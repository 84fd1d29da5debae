import pytest

from fibershift.llm.line_dedup import LineIndex, dedup_lines
from fibershift.session import create_small_df
from tests.support import rows

DOCS_SCHEMA = "doc_id bigint, text string"


def test_normalizes_only_ascii_case_and_whitespace(spark):
    first_text = "Shared LINE é\nshort one\néééééééééé\nShared LINE é"
    second_text = " \tshared line é\r\nshort one\nÉéééééééé\néééééééééé\nshared line É\n\u00a0shared line é"
    assert rows(
        dedup_lines(
            create_small_df(spark, [(2, second_text), (1, first_text)], DOCS_SCHEMA),
            batches=1,
        )
    ) == [
        (1, first_text, 4, 0),
        (2, "short one\nÉéééééééé\nshared line É\n\u00a0shared line é", 6, 2),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"numbered line {i}" for i in range(60_000))
    input_rows = [
        (None, "the first line\nan unnamed line"),
        *[(1, "the first line")] * 2,
        *[(2, "the first line\nthe second line")] * 2,
        (2, "the second line\nthe first line"),
        (3, None),
        (4, "the first line"),
        (5, long_text),
        (6, f"{long_text}\nthe end"),
    ]
    schema = f"{DOCS_SCHEMA}, n_lines string, hash string, _work0 string"
    docs_df = create_small_df(
        spark, [(*row, "old", "own", "own") for row in input_rows], schema
    )
    deduped_df = dedup_lines(docs_df)
    assert rows(deduped_df.select("doc_id", "text", "n_lines", "n_dropped")) == [
        (None, "an unnamed line", 2, 1),
        *[(1, "the first line", 1, 0)] * 2,
        *[(2, "the second line", 2, 1)] * 3,
        (3, "", 1, 0),
        (4, "", 1, 1),
        (5, long_text, 60_000, 0),
        (6, "the end", 60_001, 60_000),
    ]
    assert deduped_df.columns == [*docs_df.columns, "n_dropped"]
    assert "Python" not in deduped_df._jdf.queryExecution().executedPlan().toString()


def test_batches_use_sort_merge_join_against_compacted_runs(spark, out):
    def create_batch(batch_id):
        return create_small_df(
            spark,
            [(-batch_id, f"line of batch {batch_id}\nline of batch {batch_id // 2}")],
            DOCS_SCHEMA,
        )

    for batch_id in [0, 1, 2, 2, 3, 4]:
        deduped_df = LineIndex(spark, str(out), buckets=2 + batch_id, fanout=2).dedup(
            create_batch(batch_id), batch_id
        )
        assert deduped_df.first().n_dropped == (batch_id > 0)

    index = LineIndex(spark, str(out), fanout=2)
    assert [run.count() for run in index.runs(5)] == [4, 1]
    with index.merging():
        unseen_df = index.unseen(
            create_small_df(spark, [(b"new", 1)], "hash binary, owner bigint"), 5
        )
        plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Bucketed: true"),
        plan.count("- Sort ["),
    ) == (2, 2, 1)
    with pytest.raises(ValueError, match="Batch 5"):
        index.dedup(create_batch(6), 6)
