"""Helpers for cleaning, classifying and formatting strings."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    replace,
    substring,
    translate,
    url_encode,
    when,
)

from fibershift.functions.columns import ColumnOrName, as_column

# Characters that the target system rejects in VLAN names.
INVALID_NAME_CHARS = '0123456789@.;-" '
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}0-9]+"


class ClassificationRule(NamedTuple):
    """Assigns ``label`` to text that equals the upper-case ``word``, or contains it if ``anywhere`` is true."""

    word: str
    label: str
    anywhere: bool = False


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to upper case, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def or_empty(value: ColumnOrName) -> Column:
    """Cast a value to a string, replacing null with an empty string."""
    return coalesce(as_column(value).cast("string"), lit(""))


def form_encode(text: ColumnOrName) -> Column:
    """URL-encode text for a query string. Spark does not escape asterisks, but the target system expects it."""
    return replace(url_encode(as_column(text).cast("string")), lit("*"), lit("%2A"))


def fill_template(
    template: str, formatter: Callable[[str], Column] = or_empty
) -> Column:
    """Replace each ``{column}`` placeholder in ``template`` with that column's value, formatted by ``formatter``."""
    parts = []
    for literal, column, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if column is not None:
            parts.append(formatter(column))
    return concat(*parts)


def add_label_strict(df: DataFrame, output_col: str, template: str) -> DataFrame:
    """Add a label built from ``template``. The label is null if any referenced column is null."""
    return df.withColumn(
        output_col, fill_template(template, lambda column: col(column).cast("string"))
    )


def add_label_lenient(df: DataFrame, output_col: str, template: str) -> DataFrame:
    """Add a label built from ``template``, treating nulls as empty strings."""
    return df.withColumn(output_col, fill_template(template))


def clean_names(df: DataFrame, column: str) -> DataFrame:
    """Remove ``INVALID_NAME_CHARS`` from a name column. Nulls become empty strings."""
    return df.withColumn(column, translate(or_empty(column), INVALID_NAME_CHARS, ""))


def classify_by_rules(
    df: DataFrame,
    column: str,
    rules: Sequence[ClassificationRule],
    default: str,
    output_col: str,
) -> DataFrame:
    """Add the label of the first matching rule, or ``default``. Matching is case-insensitive for ASCII letters."""
    text = ascii_upper(column)
    labels = [
        when(
            text.contains(rule.word) if rule.anywhere else text == rule.word, rule.label
        )
        for rule in rules
    ]
    return df.withColumn(output_col, coalesce(*labels, lit(default)))


def truncate_text(df: DataFrame, column: str, max_length: int) -> DataFrame:
    """Truncate a column to ``max_length`` code points, so multi-byte characters are never split."""
    return df.withColumn(column, substring(column, 1, max_length))
