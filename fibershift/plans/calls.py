"""Helpers for querying the API call log of previous runs.

The log may contain duplicate rows. Every plan filters and projects before deduplicating,
so that request and response bodies are rarely shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from fibershift.functions.columns import ColumnOrName
from fibershift.sources.resources import Resource


def is_accepted(status_col: str = "status") -> Column:
    """Return whether the call succeeded (2xx). Never null: a call with no response counts as not accepted."""
    return expr(f"{status_col} IS NOT NULL AND {status_col} BETWEEN 200 AND 299")


def is_rejected(status_col: str = "status") -> Column:
    """Return whether the call failed with a non-retryable client error (4xx). Never null."""
    return expr(f"{status_col} IS NOT NULL AND {status_col} BETWEEN 400 AND 499")


def is_post() -> Column:
    return col("method") == "POST"


def _filter_by_method(
    api_log: DataFrame, method: str, resource: Resource | None
) -> DataFrame:
    calls = api_log.filter(col("method") == method)
    return calls if resource is None else calls.filter(col("resource") == resource.name)


def posts(api_log: DataFrame, resource: Resource | None = None) -> DataFrame:
    """Return the POST calls, optionally filtered to one resource."""
    return _filter_by_method(api_log, "POST", resource)


def filter_get_calls(api_log: DataFrame, resource: Resource | None = None) -> DataFrame:
    """Return the GET calls, optionally filtered to one resource."""
    return _filter_by_method(api_log, "GET", resource)


def deduplicate_calls(api_log: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``call_id`` and the given columns, and drop duplicate rows."""
    return api_log.select("call_id", *columns).distinct()


def agg_latest_call(*columns: str) -> Column:
    """Aggregate to the group's latest call, as a struct of ``sent_at``, ``call_id`` and the given columns."""
    return F.max(struct("sent_at", "call_id", *columns))
