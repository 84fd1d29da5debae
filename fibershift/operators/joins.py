"""Foreign-key joins and joins between the source and target systems."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fibershift.functions.columns import ColumnNames, as_list, first_matching_label
from fibershift.operators.filters import filter_not_null
from fibershift.operators.grouping import flag_has_match
from fibershift.operators.skew import join_salted

# A DataFrame and its join keys.
JoinStep = tuple[DataFrame, ColumnNames]


def join_left_chain(base: DataFrame, steps: Iterable[JoinStep]) -> DataFrame:
    """Left join each step in order. Unmatched rows are kept and duplicate keys fan out."""
    for table, on in steps:
        base = join_salted(base, table, on)
    return base


def join_inner_chain(base: DataFrame, steps: Iterable[JoinStep]) -> DataFrame:
    """Inner join each step in order, keeping only rows that match at every step."""
    for table, on in steps:
        base = join_salted(base, table, on, "inner")
    return base


def join_left_conditional(
    left: DataFrame, right: DataFrame, on: ColumnNames, condition: Column
) -> DataFrame:
    """Left join to the rows of ``right`` that satisfy ``condition``, keeping all left rows."""
    return join_salted(left, right.filter(condition), on)


def join_required(
    left: DataFrame, right: DataFrame, on: ColumnNames, column: str
) -> DataFrame:
    """Inner join to the rows of ``right`` where ``column`` is not null."""
    return join_salted(left, filter_not_null(right, column), on, "inner")


def join_via_lookup(
    left: DataFrame, lookup: DataFrame, right: DataFrame, keys: tuple[str, str]
) -> DataFrame:
    """Left join to ``right`` through ``lookup``, which maps the first key to the second."""
    return join_salted(left, join_salted(lookup.select(*keys), right, keys[1]), keys[0])


def join_cross_system(
    snapshot: DataFrame, source: DataFrame, on: Mapping[str, str], how: str = "inner"
) -> DataFrame:
    """Join target records to source rows by natural key; ``on`` maps snapshot columns to source columns."""
    renamed = source.withColumnsRenamed(
        {source_col: snapshot_col for snapshot_col, source_col in on.items()}
    )
    return join_salted(snapshot, renamed, list(on), how)


def join_reachable(
    parents: DataFrame, junction: DataFrame, children: DataFrame, keys: tuple[str, str]
) -> DataFrame:
    """Join parents to children through a many-to-many ``junction`` table, deduplicated on the two keys."""
    return join_inner_chain(
        parents, [(junction.select(*keys).distinct(), keys[0]), (children, keys[1])]
    )


def find_unmatched_rows(
    df: DataFrame, levels: Mapping[str, JoinStep], output_col: str = "unmatched"
) -> DataFrame:
    """Return rows that are unmatched at one or more levels, labelled with the first such level."""
    flagged = df
    for label, (table, on) in levels.items():
        flagged = flag_has_match(flagged, table, as_list(on), f"_{label}")
    first_unmatched = first_matching_label(
        {label: ~col(f"_{label}") for label in levels}
    )
    return filter_not_null(
        flagged.select(*df.columns, first_unmatched.alias(output_col)), output_col
    )
