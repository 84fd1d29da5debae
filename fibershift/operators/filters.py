"""Parameterized row filters. Values are passed as literals and never interpolated into SQL."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fibershift.operators.skew import join_salted

COMPARISON_OPERATORS = {
    "=": operator.eq,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def filter_compare(df: DataFrame, column: str, op: str, value: object) -> DataFrame:
    """Keep rows where ``column <op> value`` is true. Nulls never match."""
    if op not in COMPARISON_OPERATORS:
        raise ValueError(
            f"Unknown comparison {op!r}; choose from {', '.join(COMPARISON_OPERATORS)}"
        )
    return df.filter(COMPARISON_OPERATORS[op](col(column), lit(value)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is not null. Empty strings are kept."""
    return df.filter(col(column).isNotNull())


def filter_in_list(
    df: DataFrame, column: str, values: str | DataFrame | None
) -> DataFrame:
    """Keep rows where ``column`` is in ``values``, a comma-separated string or single-column DataFrame of any size.

    Items are not trimmed. An empty list disables the filter.
    """
    if isinstance(values, DataFrame):
        return (
            df
            if values.isEmpty()
            else join_salted(df, values.toDF(column).distinct(), column, "left_semi")
        )
    return df.filter(col(column).isin(values.split(","))) if values else df


def split_by_condition(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into rows where ``condition`` is true and rows where it is false or null."""
    return df.filter(condition), df.filter(~condition.eqNullSafe(True))
