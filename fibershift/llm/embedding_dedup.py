"""Near-duplicate embedding detection: generate candidates with spherical-cap filters, verify with exact float64 cosine."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from fibershift.llm.frames import (
    make_arrow_udf,
    map_groups,
    checkpoint_and_cleanup,
    store,
)
from fibershift.llm.neighbourhoods import (
    TILE_KEYS,
    build_neighbourhoods,
    replicate_to_tiles,
    with_component_min_key,
)
from fibershift.llm.spherical_caps import CapFilters
from fibershift.llm.words import lengths_to_offsets, lengths_to_run_ids
from fibershift.operators.graph import compute_component_labels
from fibershift.operators.skew import join_salted

VECTORS_PER_CHUNK = 1_000
DECODE_BATCH_SIZE = 1_000
# Minimum bucket size at which searching for a tight cluster pays off.
DENSE_BUCKET_SIZE = 16


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _build_filter_decoder(
    filters_by_dim: Mapping[int, CapFilters],
) -> Callable[[pa.Array], pa.Array]:
    def decode_filters(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        matches = []
        for dim in np.unique(dims):
            dim_idx = np.flatnonzero(dims == dim)
            for batch_idx in np.array_split(
                dim_idx, math.ceil(len(dim_idx) / DECODE_BATCH_SIZE)
            ):
                row_idx, filter_ids = filters_by_dim[dim].passed(
                    _to_scaled_matrix(vectors.take(batch_idx))
                )
                # Encode the dimension in the filter ID so vectors of different dimensions never share a filter.
                matches.append(
                    np.stack(
                        [
                            batch_idx[row_idx],
                            filter_ids * len(filters_by_dim)
                            + sorted(filters_by_dim).index(dim),
                        ]
                    )
                )
        row_idx, filter_ids = np.concatenate(matches, axis=1)
        offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(vectors)))
        return pa.ListArray.from_arrays(
            offsets, filter_ids[np.argsort(row_idx, kind="stable")]
        )

    return decode_filters


def _shares_earlier_neighbourhood(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that share an earlier neighbourhood and are therefore counted there instead."""
    leaders, leader_idx = np.unique(
        tile["earlier"].flatten().to_numpy(), return_inverse=True
    )
    is_shared = np.bincount(leader_idx, minlength=len(leaders)) > 1
    row_idx = lengths_to_run_ids(tile["earlier"].value_lengths().to_numpy())
    entry_mask = is_shared[leader_idx]
    membership = np.zeros((len(tile), is_shared.sum()), np.float32)
    membership[
        row_idx[entry_mask], np.cumsum(is_shared)[leader_idx[entry_mask]] - 1
    ] = 1
    return membership[left] @ membership[right].T > 0


def _verify_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch | None:
    """Verify a tile's candidate pairs and return each linked point's match count and component representative."""
    points, labels, copies, chunks = (
        tile[name].to_numpy() for name in ("point", "label", "copies", "chunk")
    )
    left, right = (
        np.flatnonzero(chunks == tile[chunk_col][0].as_py())
        for chunk_col in ("low", "high")
    )
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    is_match = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    is_match &= (left[:, None] < right) & (labels[left, None] != labels[right])
    if not is_match.any():
        return None
    row_idx, col_idx = np.nonzero(
        is_match & ~_shares_earlier_neighbourhood(tile, left, right)
    )
    src, dst = left[row_idx], right[col_idx]
    match_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    result = {
        "point": points,
        "group": points[compute_component_labels(src, dst, len(tile))],
        "reached": match_counts.astype(int),
    }
    return pa.record_batch(result).filter(match_counts > 0)


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    def dot(a: str, b: str) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x.cast("double") * y),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    squared_norms = dot(left_col, left_col), dot(right_col, right_col)
    in_range = squared_norms[0].between(1e-100, 1e100) & squared_norms[1].between(
        1e-100, 1e100
    )
    return when(
        in_range, dot(left_col, right_col) / sqrt(squared_norms[0] * squared_norms[1])
    )


def _find_tight_clusters(
    points_df: DataFrame, members_df: DataFrame, threshold: float
) -> DataFrame:
    """Return (point, label) for points within half the threshold angle of their label, their largest bucket's leader.

    By the triangle inequality, all points with the same label are linked, so their links can be counted without
    pairwise comparison.
    """
    dense_by_point = members_df.filter(col("crowd") >= DENSE_BUCKET_SIZE).groupBy(
        "point"
    )
    labels_df = dense_by_point.agg(
        F.max(struct("crowd", "leader"))["leader"].alias("label")
    )
    vectors_df = points_df.select("point", "vector")
    pairs_df = join_salted(
        labels_df.join(vectors_df, "point"),
        vectors_df.toDF("label", "centre"),
        "label",
        "inner",
    )
    is_near_centre = (
        _cosine_similarity("vector", "centre") > math.sqrt((1 + threshold) / 2) + 1e-9
    )
    return store(pairs_df.filter(is_near_centre).select("point", "label"))


def _with_cluster_labels(df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    return join_salted(df, clusters_df, "point").withColumn(
        "label", coalesce("label", "point")
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.99,
    seed: int = 0,
    vectors_per_chunk: int = VECTORS_PER_CHUNK,
) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``threshold`` and return one row per input row.

    The output has ``key``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest
    non-null key in the connected component) and ``kept`` (whether that is the row's own key). Pairs below the
    threshold are never linked. A pair exactly at the threshold is found with probability ``recall``, more similar
    pairs with higher probability, and identical vectors always.

    Vectors that are null, empty or all zero, or that contain a null, NaN or infinity, are never linked. Neither are
    vectors of different dimensions linked to each other. Repeated rows count as duplicates of each other, and keys
    may be null or non-unique. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            f"threshold must lie in (0, 1] and recall in (0, 1), but they are {threshold} and {recall}"
        )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("vector", lambda value: value != 0)
    digest = when(is_valid, struct(xxhash64("vector"), xxhash64(lit(1), "vector")))
    input_df = embeddings.select(monotonically_increasing_id(), key, vector).toDF(
        "row", "key", "vector"
    )
    rows_df = store(input_df.withColumn("digest", digest))

    valid_df = rows_df.filter("digest IS NOT NULL")
    dim_counts = valid_df.groupBy(size("vector")).count().collect()
    filters_by_dim = {
        dim: CapFilters.design(dim, count, threshold, recall, seed)
        for dim, count in dim_counts
    }
    filters_udf = make_arrow_udf(
        rows_df.sparkSession,
        lambda: _build_filter_decoder(filters_by_dim),
        "array<bigint>",
    )
    distinct_df = valid_df.groupBy("digest").agg(
        F.min("row").alias("point"),
        F.count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    points_df = store(distinct_df.withColumn("filters", filters_udf("vector")))
    members_df = build_neighbourhoods(
        points_df.selectExpr(
            "point",
            "explode(filters) AS bucket",
            "xxhash64(point) AS priority",
            "1 AS weight",
        )
    )

    clusters_df = _find_tight_clusters(points_df, members_df, threshold)
    preceding_window = (
        Window.partitionBy("point")
        .orderBy("leader")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates_df = _with_cluster_labels(members_df, clusters_df).withColumn(
        "earlier", collect_list("leader").over(preceding_window)
    )
    tiles_df = replicate_to_tiles(
        checkpoint_and_cleanup(candidates_df), vectors_per_chunk
    )
    tile_vectors_df = join_salted(
        tiles_df, points_df.select("point", "copies", "vector"), "point", "inner"
    )
    schema = "point bigint, group bigint, reached bigint"
    matches_df = checkpoint_and_cleanup(
        map_groups(
            tile_vectors_df,
            TILE_KEYS,
            lambda tile: _verify_tile(tile, threshold),
            schema,
            ["chunk"],
        )
    )

    labelled_df = _with_cluster_labels(
        points_df.select("point", "digest", "copies"), clusters_df
    )
    counts_df = join_salted(
        labelled_df,
        labelled_df.groupBy("label").agg(F.sum("copies").alias("clustered")),
        "label",
    )
    counts_df = counts_df.join(
        matches_df.groupBy("point").agg(F.sum("reached").alias("reached")),
        "point",
        "left",
    )
    link_counts_df = join_salted(
        rows_df.drop("vector"), counts_df, "digest"
    ).selectExpr(
        "key",
        "coalesce(point, row) AS point",
        "coalesce(clustered - 1, 0) + coalesce(reached, 0) AS n_links",
    )
    components_df = with_component_min_key(
        link_counts_df, matches_df.select("point", "group").union(clusters_df)
    )
    return components_df.selectExpr(
        f"key AS `{key}`",
        "n_links",
        "smallest AS component_id",
        "key <=> smallest AS kept",
    )
