"""Exact, parallel greedy matching with capacity constraints.

Greedy matching is sequential, but a pair's outcome depends only on earlier pairs with the same seeker or provider.
Each task therefore scans a partition of bounded size and resolves the pairs whose dependencies are all local. The
few unresolved pairs at partition boundaries are deferred to the next pass.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from fibershift.operators.grouping import count_matches, union_all
from fibershift.operators.skew import join_salted
from fibershift.session import truncate_lineage, get_parallelism

PAIRS_PER_TASK = 200_000


def _match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``granted`` to sorted pairs: true, false, or null if the outcome may depend on another partition."""
    remaining_capacity = {}
    pending_counts = Counter()
    rejection_counts = Counter()
    matched_seekers = set()

    def resolve_pair(
        seeker: int, provider: int, choice: int, capacity: int, is_head: bool
    ) -> bool | None:
        if is_head:
            remaining_capacity[provider] = capacity
        if seeker in matched_seekers or remaining_capacity.get(provider) == 0:
            rejection_counts[seeker] += 1
            return False
        if (
            rejection_counts[seeker] == choice - 1
            and remaining_capacity.get(provider, 0) > pending_counts[provider]
        ):
            matched_seekers.add(seeker)
            remaining_capacity[provider] -= 1
            return True
        pending_counts[provider] += 1
        return None

    for batch in batches:
        columns = (
            batch[name].to_pylist()
            for name in ("seeker", "provider", "choice", "capacity", "is_head")
        )
        yield batch.append_column(
            "granted", pa.array(map(resolve_pair, *columns), pa.bool_())
        )


def _run_matching_pass(pairs: DataFrame, num_partitions: int) -> DataFrame:
    """Run one pass. If a provider spans partitions, only the one holding its first pair can grant its matches."""
    choice_rank = row_number().over(
        Window.partitionBy("seeker").orderBy("cost", "provider")
    )
    first_seekers = pairs.groupBy("provider").agg(
        F.min(struct("cost", "seeker"))["seeker"].alias("head")
    )
    ranked = pairs.withColumn("choice", choice_rank)
    flagged = join_salted(ranked, first_seekers, "provider").selectExpr(
        "*", "seeker = head AS is_head"
    )
    partitioned = flagged.repartitionByRange(
        num_partitions, "area", "provider", "cost", "seeker"
    )
    schema = StructType([*flagged.schema, StructField("granted", BooleanType())])
    results = partitioned.sortWithinPartitions("cost", "seeker", "provider").mapInArrow(
        _match_partition, schema
    )
    return results.filter("granted IS NOT FALSE").select(*pairs.columns, "granted")


def match_greedily(pairs: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Match pairs greedily in ``cost``, ``seeker``, ``provider`` order, with at most one match per seeker.

    Each pair must also include its provider's ``capacity`` and ``area``, a sortable locality key that is close for
    providers that share seekers. The area affects only the number of passes.
    """
    pairs, matches = truncate_lineage(pairs), []
    # Use full parallelism first, then as few partitions as possible: fewer boundaries leave fewer pairs unresolved.
    num_partitions = max(
        math.ceil(pairs.count() / pairs_per_task), get_parallelism(pairs.sparkSession)
    )
    while num_partitions:
        results = truncate_lineage(_run_matching_pass(pairs, num_partitions))
        matches.append(results.filter("granted").select("seeker", "provider", "cost"))
        unresolved = count_matches(
            results.filter("granted IS NULL").drop("granted"),
            matches[-1],
            "provider",
            "used",
        )
        with_capacity = unresolved.withColumn(
            "capacity", col("capacity") - col("used")
        ).filter("capacity > 0")
        pairs = truncate_lineage(
            join_salted(with_capacity.drop("used"), matches[-1], "seeker", "left_anti")
        )
        num_partitions = math.ceil(pairs.count() / pairs_per_task)
    return union_all(matches)
