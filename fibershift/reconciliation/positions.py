"""Compare source and target coordinates within a tolerance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fibershift.functions.columns import any_of
from fibershift.functions.geo import COORDINATE_COLUMNS

# The target stores six decimal places, so this is the maximum rounding error.
TOLERANCE_DEGREES = 0.0000005


def has_moved() -> Column:
    """Check whether either target coordinate (null treated as 0) differs from the source by more than the tolerance."""
    deltas = (
        coalesce(f"target_{axis}", lit(0.0)) - col(axis) for axis in COORDINATE_COLUMNS
    )
    return any_of(F.abs(delta) > TOLERANCE_DEGREES for delta in deltas)
