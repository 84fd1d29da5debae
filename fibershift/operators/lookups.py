"""Lookups that enrich a DataFrame without join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    min_by,
    raise_error,
    struct,
    to_json,
    when,
)

from fibershift.functions.columns import ColumnNames, as_list
from fibershift.operators.grouping import dedup_by_key
from fibershift.operators.skew import join_salted


def lookup_scalar(
    df: DataFrame,
    dim: DataFrame,
    on: ColumnNames,
    value_col: str,
    strict: bool = True,
    count_as: str | None = None,
) -> DataFrame:
    """Add ``value_col`` from the single matching row of ``dim``, or null if there is none.

    Multiple matches fail the job, or yield null if ``strict`` is false; an arbitrary match is never chosen.
    ``count_as`` names an optional column for the match count.
    """
    keys = as_list(on)
    dim_by_key = dim.groupBy(*keys).agg(
        count("*").alias("_matches"), first(value_col).alias(value_col)
    )
    match_count = coalesce("_matches", lit(0))
    error_message = concat(
        lit(f"Several rows offer {value_col} for "), to_json(struct(*keys))
    )
    new_columns = {
        value_col: when(match_count <= 1, col(value_col)).otherwise(
            raise_error(error_message) if strict else None
        )
    }
    if count_as:
        new_columns[count_as] = match_count
    return join_salted(df, dim_by_key, keys).withColumns(new_columns).drop("_matches")


def lookup_two_hop(
    df: DataFrame,
    lookup: DataFrame,
    dim: DataFrame,
    keys: tuple[str, str],
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from ``dim`` via ``lookup``, which maps the first key to the second. Both hops are strict."""
    return lookup_scalar(
        lookup_scalar(df, lookup, keys[0], keys[1]), dim, keys[1], value_col
    ).drop(keys[1])


def lookup_first_match(
    df: DataFrame,
    dim: DataFrame,
    on: ColumnNames,
    order_by: str = "pos",
    how: str = "left",
) -> DataFrame:
    """Join the first matching row of ``dim`` in sort order, excluding its ``order_by`` column."""
    return join_salted(df, dedup_by_key(dim, on, order_by).drop(order_by), on, how)


def remap_values(
    df: DataFrame,
    mapping: DataFrame,
    keys: ColumnNames,
    flag_col: str,
    output_col: str = "package_name",
) -> DataFrame:
    """Map each plan to its replacement package: ``package_tel`` where ``flag_col`` is true, else ``package_n``.

    The first key is the plan, which is used as the fallback when the mapping is missing or null.
    """
    keys = as_list(keys)
    mapped = lookup_first_match(
        df, mapping.select(*keys, "pos", "package_n", "package_tel"), keys
    )
    replacement = when(col(flag_col), col("package_tel")).otherwise(col("package_n"))
    return mapped.withColumn(output_col, coalesce(replacement, keys[0])).drop(
        "package_n", "package_tel"
    )


def with_scalar_from_first_row(
    df: DataFrame, dim: DataFrame, value_col: str, order_by: str = "pos"
) -> DataFrame:
    """Add ``value_col`` from the first row of ``dim`` to every row via a scalar subquery; null if ``dim`` is empty."""
    return df.withColumn(value_col, dim.agg(min_by(value_col, order_by)).scalar())
