"""Deduplicate, nest, count and aggregate rows by key, reducing data before the shuffle where possible."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    sort_array,
    struct,
)

from fibershift.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_list,
    first_matching_label,
)
from fibershift.operators.skew import join_salted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames | Sequence[Column],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``output_col``. Null keys form their own group.

    Spark plans this as a window group limit on both sides of the shuffle, so a hot key shuffles only ``limit`` rows
    from each input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(keys)).orderBy(*as_list(order_by))
    )
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def dedup_by_key(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames | Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return first_per_key(df, keys, order_by, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, keys: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Deduplicate by key, keeping the last row in sort order."""
    return dedup_by_key(df, keys, [desc(name) for name in as_list(order_by)])


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    on: ColumnNames,
    order_by: ColumnNames,
    output_col: str,
    element: ColumnOrName | None = None,
) -> DataFrame:
    """Add a sorted array of child rows to each parent, empty if it has none.

    ``element`` defaults to a struct of the child's non-key columns. Each array is stored in a single row, so it
    must fit in memory.
    """
    keys = as_list(on)
    if element is None:
        element = struct(*(column for column in children.columns if column not in keys))
    entries = sort_array(
        collect_list(struct(*as_list(order_by), as_column(element).alias("_element")))
    )
    child_arrays = children.groupBy(*keys).agg(entries["_element"].alias(output_col))
    return join_salted(parents, child_arrays, keys).withColumn(
        output_col, coalesce(output_col, array())
    )


def concat_children(
    df: DataFrame,
    keys: ColumnNames,
    text_col: str,
    order_by: ColumnNames,
    terminator: str = "",
) -> DataFrame:
    """Concatenate ``text_col`` per key in sort order, appending ``terminator`` to every value, including the last."""
    entries = collect_list(
        struct(*as_list(order_by), concat(text_col, lit(terminator)).alias("_text"))
    )
    return df.groupBy(*as_list(keys)).agg(
        array_join(sort_array(entries)["_text"], "").alias(text_col)
    )


def count_matches(
    parents: DataFrame, children: DataFrame, on: ColumnNames, output_col: str
) -> DataFrame:
    """Add each parent's number of matching children, or 0 if it has none."""
    counts = children.groupBy(*as_list(on)).agg(count("*").alias(output_col))
    return join_salted(parents, counts, on).withColumn(
        output_col, coalesce(output_col, lit(0))
    )


def flag_has_match(
    parents: DataFrame,
    children: DataFrame,
    on: ColumnNames,
    output_col: str = "has_match",
) -> DataFrame:
    """Flag whether each parent has a matching child, without duplicating parent rows."""
    child_keys = (
        children.select(*as_list(on)).distinct().withColumn(output_col, lit(True))
    )
    return join_salted(parents, child_keys, on).withColumn(
        output_col, col(output_col).isNotNull()
    )


def subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate integer measures over several grouping sets in one pass.

    The ``level`` column distinguishes a subtotal from a group with a null key. A level without keys (the grand
    total) yields a row of zeros when the input is empty.
    """
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )

    def compute_grouping_id(level_keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )

    level = first_matching_label(
        {
            name: grouping_id() == compute_grouping_id(level_keys)
            for name, level_keys in levels.items()
        }
    )
    totals = df.groupingSets(
        [list(level_keys) for level_keys in levels.values()], *keys
    ).agg(
        level.alias("level"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    grand_total_levels = [name for name, level_keys in levels.items() if not level_keys]
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(grand_total_levels)).alias("level")
    )
    return (
        totals.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(*(coalesce(F.max(name), lit(0)).alias(name) for name in measures))
    )
