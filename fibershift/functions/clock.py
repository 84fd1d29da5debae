"""Helpers for run timestamps and time buckets. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros

from fibershift.functions.columns import ColumnOrName


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def format_path_timestamp(run_time: datetime) -> str:
    """Format the run time for use in folder names."""
    return as_utc(run_time).strftime("%Y-%m-%d-%H-%M-%S")


def add_run_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add a constant ``created_date`` column with the run time in ISO 8601 format, to millisecond precision."""
    iso_timestamp = (
        as_utc(run_time).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )
    return df.withColumn("created_date", lit(iso_timestamp))


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket_start(timestamp: ColumnOrName, bucket_width: timedelta) -> Column:
    """Return the start of the fixed-width, epoch-aligned bucket that contains ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, to_microseconds(bucket_width))
    )
