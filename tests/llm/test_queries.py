"""Test the full-table queries against their reference SQL and on empty input."""

import pytest

from fibershift.llm import queries
from fibershift.session import map_concurrently
from tests.llm.corpora import run_reference_sql
from tests.support import assert_same_table

QUERIES_WITH_SQL = {
    "deduplicated_lines": queries.deduplicated_lines,
    "shingle_components": queries.shingle_components,
    "archived_pages": queries.archived_pages,
    "unigram_scores": queries.language_model_scores,
    "quality_counts": queries.quality_verdicts,
}


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus", "empty_corpus"])
def test_queries_match_reference_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    results = map_concurrently(
        spark,
        lambda query: query(spark.newSession(), data_dir).toArrow(),
        QUERIES_WITH_SQL.values(),
    )
    for name, result in zip(QUERIES_WITH_SQL, results):
        expected = run_reference_sql(data_dir, name)
        assert_same_table(result.select(expected.column_names), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.token_round_trips,
        queries.packed_pieces,
        queries.toxicity_scores,
        queries.page_texts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, tokenizer_dir, query):
    assert query(spark, empty_corpus).collect() == []
