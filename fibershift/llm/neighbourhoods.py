"""Group candidate buckets into bounded comparison tasks without materialising a row per pair.

A similarity search assigns *points* to buckets so that similar points share at least one bucket, and usually many.
Each bucket picks a leader, and buckets with the same leader are merged into a *neighbourhood*. A point's data is
therefore shuffled once to each of a few neighbourhoods instead of once per bucket or pair. Neighbourhoods too large
for one task are split into chunks, and each pair of chunks is a *tile*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fibershift.llm.frames import checkpoint_and_cleanup
from fibershift.operators.graph import connected_components, with_component
from fibershift.operators.skew import join_salted, disable_broadcast

TILE_KEYS = ["leader", "low", "high"]


def build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Aggregate (bucket, point, priority, weight) rows into (leader, point, weight, crowd) rows.

    A bucket's leader is its point with the lowest ``priority``. Points that share a bucket share a neighbourhood.
    ``crowd`` is the size of the point's largest bucket in that neighbourhood.
    """
    buckets = postings.groupBy("bucket").agg(
        min_by("point", "priority").alias("leader"), count("*").alias("crowd")
    )
    with_leader = join_salted(
        disable_broadcast(postings.drop("priority")),
        buckets.filter("crowd > 1"),
        "bucket",
        "inner",
    )
    return checkpoint_and_cleanup(
        with_leader.groupBy("leader", "point", "weight").agg(
            F.max("crowd").alias("crowd")
        )
    )


def replicate_to_tiles(members: DataFrame, chunk_weight: int) -> DataFrame:
    """Replicate each (leader, point, weight, label) row to its tiles, adding ``chunk``, ``low`` and ``high``.

    Two points of a neighbourhood with different labels are co-located in the tile (``low``, ``high``) of their two
    chunks. Points with the same label need no comparison, so the label with the largest total weight gets dedicated
    chunks that are never paired with each other. This makes the cost of a huge group of near-duplicates linear in
    its size rather than quadratic.
    """
    label_weights = members.groupBy("leader", "label").agg(
        F.sum("weight").alias("weight")
    )
    totals = label_weights.groupBy("leader").agg(
        F.max(struct("weight", "label")).alias("top"), F.sum("weight").alias("total")
    )
    is_oversized = col("total") > chunk_weight
    chunk_plans = totals.filter("total > top.weight").select(
        "leader",
        when(is_oversized, col("top.label")).alias("apart"),
        ceil((col("total") - col("top.weight")) / chunk_weight).alias("mixed"),
        when(is_oversized, ceil(col("top.weight") / chunk_weight))
        .otherwise(0)
        .alias("pure"),
    )
    point_hash = xxhash64("leader", "point")
    n_mixed = col("mixed")
    n_dedicated = col("pure")
    is_dedicated = col("label").eqNullSafe(col("apart"))
    replicated = join_salted(members, chunk_plans, "leader", "inner").select(
        *members.columns,
        when(is_dedicated, n_mixed + pmod(point_hash, n_dedicated))
        .otherwise(pmod(point_hash, n_mixed))
        .alias("chunk"),
        explode(
            sequence(
                lit(0), when(is_dedicated, n_mixed).otherwise(n_mixed + n_dedicated) - 1
            )
        ).alias("partner"),
    )
    tile_columns = {
        "low": least("chunk", "partner"),
        "high": greatest("chunk", "partner"),
    }
    return disable_broadcast(replicated.withColumns(tile_columns).drop("partner"))


def with_component_min_key(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``smallest`` to (key, point, ...) rows: the minimum non-null key in the point's connected component."""
    labelled = checkpoint_and_cleanup(
        with_component(df, "point", connected_components(edges))
    )
    min_keys = labelled.groupBy("component").agg(F.min("key").alias("smallest"))
    return join_salted(labelled, min_keys, "component").drop("component")
