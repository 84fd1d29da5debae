"""Tests for the corpus pipeline. All insults are synthetic test data."""

import corpus_pipeline
from fibershift.session import map_concurrently, create_small_df
from tests.llm.corpora import documents, apply_random_edits, prose, write_corpus
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_applies_each_stage_and_reuses_outputs_on_restart(
    spark, tmp_path, out, tokenizer_dir
):
    clean_texts = [" ".join(prose(f"clean{seed}", 150).split()) for seed in range(100)]
    toxic_texts = [generate_toxic_text(seed) for seed in range(25)]
    dirty_texts = [
        f"{prose('own', 90)}\n{clean_texts[0]}",
        apply_random_edits(clean_texts[1], 1, 1),
        prose("loud", 150).upper(),
        "short",
        None,
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(122)]
    data_dir = write_corpus(
        tmp_path,
        documents=documents(clean_texts + toxic_texts + dirty_texts),
        labels=labels,
    )

    packed_df = corpus_pipeline.run(spark, data_dir, str(out))

    stage_dfs = [
        spark.read.parquet(str(stage_dir)) for stage_dir in sorted(out.iterdir())
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs[:4]
    )
    assert [{row.doc_id for row in df.collect()} for df in stage_dfs] == [
        set(range(127)),
        *[{*range(100), 125, 126}] * 2,
        *[{*range(100), 125}] * 2,
    ]
    assert stage_dfs[2].filter("doc_id = 125").first()[1::3] == (
        prose("own", 90),
        len(prose("own", 90)),
    )
    assert rows(corpus_pipeline.run(spark, data_dir, str(out))) == rows(packed_df)


def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, empty_corpus, tokenizer_dir
):
    text = prose(1, 80)
    long_text = " ".join(prose(2, 40_000).split())
    input_rows = [
        (None, None, None, None, None),
        *[(1, text, "en", "web", 1)] * 2,
        (2, "", None, None, 0),
    ]
    extra_columns = ["kept", "score", "predicted", "others", "n_lines", "key", "length"]
    schema = ", ".join([DOCS_SCHEMA, *(f"{name} string" for name in extra_columns)])

    def run_stage(stage):
        session = spark.newSession()
        docs_df = create_small_df(
            session,
            [
                (*row, *extra_columns)
                for row in [*input_rows, (3, long_text, "en", None, None)]
            ],
            schema,
        )
        return stage[1](session, docs_df, empty_corpus).toArrow()

    results = map_concurrently(spark, run_stage, corpus_pipeline.STAGES)
    all_ids = [None, 1, 1, 2, 3]
    ids_by_stage = [[row[0] for row in rows(table)] for table in results[:4]]
    assert ids_by_stage == [[1, 1, 3], all_ids, all_ids, [None, 1, 2, 3]]
    assert all(
        list(row[5:]) == extra_columns for table in results[:4] for row in rows(table)
    )
    assert [row[0] for row in rows(results[4]) if row[1] == 0] == all_ids


def test_empty_corpus_returns_empty_packing_plan(spark, empty_corpus, tokenizer_dir):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
