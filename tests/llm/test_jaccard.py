import itertools
import random

import pytest

from fibershift.llm.jaccard import JaccardJoin, SimilarityConfig, drop_near_duplicates
from fibershift.llm.neighbourhoods import replicate_to_tiles
from fibershift.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    compute_component_labels,
    words,
)
from tests.support import rows

DOCS_SCHEMA = "doc_id bigint, text string"


def build_shingles(text, width):
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def generate_edge_case_texts():
    """Generate near-threshold clusters, a chain of edits, small-vocabulary texts and pairs exactly at the threshold."""
    rng = random.Random(1)
    chain = [prose("chain", 80)]
    for step in range(15):
        chain.append(apply_random_edits(chain[-1], step, 2))
    near_duplicates = [
        apply_random_edits(prose(group, 70), seed, seed % 6)
        for group in range(2)
        for seed in range(50)
    ]
    small_vocab_texts = [
        " ".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(80)
    ]
    boundary_texts = [
        " ".join(f"t{i}" for i in range(length)) for length in (21, 17, 13)
    ]
    return [
        *chain,
        *near_duplicates,
        *small_vocab_texts,
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(2, 0.8, chunk_weight=3_000), SimilarityConfig(3, 0.6, orders=5)],
)
def test_pairs_and_components_match_brute_force(spark, similarity):
    texts = generate_edge_case_texts()
    shingles = [build_shingles(text, similarity.words) for text in texts]
    edges = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in itertools.combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= round(100 * similarity.threshold) * len(shingles[a] | shingles[b])
    }
    canonical_ids = [
        shingles.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingles)
    ]

    join = JaccardJoin(
        create_small_df(spark, list(enumerate(texts)), DOCS_SCHEMA).repartition(3),
        "doc_id",
        "text",
        similarity,
    )

    component_labels = compute_component_labels(range(len(shingles)), edges)
    assert rows(join.components()) == [
        (doc_id, len(shingles[doc_id]), label)
        for doc_id, label in component_labels.items()
    ]
    assert rows(join.membership()) == list(enumerate(canonical_ids))
    assert rows(join.pairs()) == [
        (a, b, jaccard)
        for (a, b), jaccard in edges.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    input_rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, apply_random_edits(text, 1, 1)),
        (None, other_text),
        (5, None),
        (5, None),
        (6, ""),
    ]
    docs_df = create_small_df(
        spark,
        [(*row, "own", None) for row in input_rows],
        f"{DOCS_SCHEMA}, key string, component_id int",
    )
    expected = [(None, other_text), (3, text), (5, None), (6, "")]
    assert rows(drop_near_duplicates(docs_df)) == [
        (*row, "own", None) for row in expected
    ]


def test_tiling_skips_self_join_of_connected_group(spark):
    members_df = spark.range(10_003).selectExpr(
        "0L AS leader", "id AS point", "1 AS weight", "if(id < 3, id, 3) AS label"
    )
    tile_sizes = [
        row["count"]
        for row in replicate_to_tiles(members_df, 100)
        .groupBy("low", "high")
        .count()
        .collect()
    ]
    assert (
        len(tile_sizes) == 101
        and sum(tile_sizes) == 10_000 + 3 * 101
        and max(tile_sizes) < 150
    )
