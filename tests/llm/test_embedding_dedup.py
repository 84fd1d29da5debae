import itertools
import math

import numpy as np
import pytest

from fibershift.llm.embedding_dedup import find_near_duplicate_vectors
from fibershift.llm.spherical_caps import CapFilters, list_decode
from fibershift.session import create_small_df
from tests.llm.corpora import compute_component_labels
from tests.support import rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decode_matches_brute_force():
    scores = np.random.default_rng(1).standard_normal((3, 20, 5))
    expected = {
        (vector_idx, 25 * a + 5 * b + c)
        for vector_idx, a, b, c in itertools.product(range(20), *[range(5)] * 3)
        if scores[0, vector_idx, a]
        + scores[1, vector_idx, b]
        + scores[2, vector_idx, c]
        >= 3
    }
    assert sorted(zip(*list_decode(scores, 3))) == sorted(expected)


@pytest.mark.parametrize(
    "dimensions, corpus_size", [(3, 10), (64, 50_000), (300, 50_000), (64, 10**9)]
)
def test_recall_at_similarity_threshold_holds_across_sizes(dimensions, corpus_size):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.standard_normal((1000, dimensions)))
    filters = CapFilters.design(dimensions, corpus_size, 0.9, 0.99)
    collisions = set(zip(*filters.passed(vectors))) & set(
        zip(*filters.passed(make_vectors_at_cosine(vectors, 0.9, rng)))
    )
    assert len({pair_idx for pair_idx, _ in collisions}) >= 975


def test_near_duplicates_match_brute_force_including_groups_larger_than_chunk_size(
    spark,
):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((150, 32)))
    borderline_vectors = [
        make_vectors_at_cosine(base_vectors[:20], 0.9001, rng),
        make_vectors_at_cosine(base_vectors[20:40], 0.8999, rng),
    ]
    tight_cluster, loose_cluster = (
        make_vectors_at_cosine(base_vectors[[centre_idx] * 60], cosine, rng)
        for centre_idx, cosine in ((50, 0.99), (51, 0.95))
    )
    vectors = np.concatenate(
        [
            base_vectors,
            *borderline_vectors,
            tight_cluster,
            loose_cluster,
            loose_cluster[[0] * 30],
            7 * base_vectors[60:63],
        ]
    ).astype(np.float32)
    df = create_small_df(
        spark,
        list(enumerate(vectors.tolist())),
        "vec_id bigint, embedding array<float>",
    )

    result_df = find_near_duplicate_vectors(
        df.repartition(3), recall=0.999999, vectors_per_chunk=25
    )

    normalized = l2_normalize(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    labels = compute_component_labels(
        range(len(normalized)), list(zip(*np.nonzero(adjacency)))
    )
    assert rows(result_df) == [
        (vec_id, adjacency[vec_id].sum(), label, vec_id == label)
        for vec_id, label in labels.items()
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e200, 2e200]),
        (21, [1e-200, 2e-200]),
        (22, [1.0, 2.0, 0.0]),
    ]
    input_rows = [
        (vec_id, vector, "clash", 9)
        for vec_id, vector in [*enumerate(invalid_vectors), *valid_rows]
    ]
    df = create_small_df(
        spark,
        input_rows,
        "vec_id bigint, embedding array<double>, point string, n_links int",
    )
    assert rows(find_near_duplicate_vectors(df)) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 0, 22, True),
    ]
    assert find_near_duplicate_vectors(df.limit(0)).collect() == []
