"""Parse numbers from manually entered text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract

from fibershift.functions.columns import ColumnOrName, ColumnNames, as_column, as_list

LEADING_NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)?\z"


def extract_number(text: ColumnOrName, pattern: str, sql_type: str) -> Column:
    """Extract the number in the pattern's first capture group, or null if there is no match.

    Non-matches are converted to null before the cast because failed casts are slow.
    """
    return nullif(regexp_extract(text, pattern, 1), lit("")).try_cast(sql_type)


def parse_leading_number(text: ColumnOrName) -> Column:
    """Parse the numeric prefix of a string, defaulting to 0: ``12abc`` gives 12 and ``-34,61`` gives -34."""
    return coalesce(extract_number(text, LEADING_NUMBER_PATTERN, "double"), lit(0.0))


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Check whether the entire string is a decimal number with no padding, plus sign or exponent."""
    return as_column(text).rlike(PLAIN_DECIMAL_PATTERN)


def coerce_numeric(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Convert string columns to doubles by parsing their numeric prefixes."""
    return df.withColumns(
        {name: parse_leading_number(name) for name in as_list(columns)}
    )
