"""General-purpose helpers for columns and column-name arguments."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str
ColumnNames = str | Sequence[str]


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def as_list(columns: ColumnOrName | Sequence[ColumnOrName]) -> list:
    """Normalize a single column or a sequence of columns to a list."""
    return [columns] if isinstance(columns, (str, Column)) else list(columns)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def first_matching_label(
    conditions_by_label: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    (label, condition), *remaining = conditions_by_label.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a constant or another column. Empty strings are left unchanged."""
    return df.withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )
