"""Connected components by iterative graph contraction.

Each pass splits the edges into partitions of bounded size, contracts the local components of each partition, and
continues with the remaining edges between them. A component is represented by its node with the lowest random
priority, which shrinks even a long chain by a constant factor per pass (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Partitioning by edge, not node, avoids skew from high-degree nodes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from fibershift.operators.skew import join_salted
from fibershift.session import truncate_lineage, get_parallelism

EDGES_PER_TASK = 200_000


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each zero-indexed node with the lowest node index in its connected component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        is_cross_edge = labels[src] != labels[dst]
        src = labels[src][is_cross_edge]
        dst = labels[dst][is_cross_edge]
    return labels


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in one partition's edges to the representative of its local component."""
    if not (batches := list(batches)):
        return
    a, b, priority_a, priority_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_indices, node_indices = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    priority_order = np.argsort(np.concatenate([priority_a, priority_b])[first_indices])
    nodes = nodes[priority_order]
    node_indices = np.argsort(priority_order)[node_indices]
    labels = compute_component_labels(
        node_indices[: len(a)], node_indices[len(a) :], len(nodes)
    )
    yield pa.record_batch([nodes, nodes[labels]], ["node", "component"])


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Add the component ID for ``node_col``, defaulting to the node's own ID if it is not in ``components``."""
    labelled = join_salted(df, components.toDF(node_col, "_label"), node_col)
    return labelled.withColumn(output_col, coalesce("_label", node_col)).drop("_label")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = (
        edges.toDF("x", "y")
        .filter("x <> y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )
    return truncate_lineage(normalized.distinct())


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each connected ``node`` in a two-column edge list of 64-bit IDs to its ``component``, a member node's ID.

    The first pass uses full parallelism. Later passes use only the partitions they need, and the last uses one.
    """
    contractions = []
    for iteration in itertools.count():
        edges = _deduplicate_edges(edges)
        num_partitions = max(
            math.ceil(edges.count() / edges_per_task),
            1 if iteration else get_parallelism(edges.sparkSession),
        )
        priority = {
            name: xxhash64(name, lit(iteration)) for name in ("a", "b", "component")
        }
        partitioned = (
            edges.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        prioritized = partitioned.withColumns(
            {"pa": priority["a"], "pb": priority["b"]}
        )
        components = prioritized.mapInArrow(
            _compute_local_components, "node bigint, component bigint"
        )
        if num_partitions == 1:
            break
        # Assign a node that spans partitions to one of its local components, and add edges from the others to it.
        local_components = truncate_lineage(components)
        representative = min_by("component", priority["component"]).alias("component")
        contraction = truncate_lineage(
            local_components.groupBy("node").agg(representative)
        )
        contractions.append(contraction)
        edges = with_component(
            with_component(local_components, "node", contraction, "node"),
            "component",
            contraction,
        )
    for contraction in reversed(contractions):
        components = with_component(contraction, "component", components)
    return truncate_lineage(components)
