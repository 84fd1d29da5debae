"""Troubleshooting exports for field crews and the target system's support team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibershift.audits.integrity import trace_broken_paths
from fibershift.plans.calls import is_accepted
from fibershift.run import Run
from fibershift.sinks.audit_log import build_log_entries, sink_audit_log
from fibershift.sinks.csv_files import sink_csv
from fibershift.sources.inventory import Inventory
from fibershift.storage import resolve_output_folder

REPAIR_COLUMNS = (
    "id_reservation_onu",
    "nap_break",
    "nap_missing_id",
    "splitter_break",
    "splitter_missing_id",
)


def export_path_repairs(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Write wired reservations with a broken fiber path to CSV and return the written rows."""
    folder = (
        resolve_output_folder(spark, run.out_dir)
        / "reports"
        / f"path_repairs_{run.stamp}"
    )
    broken_paths = trace_broken_paths(spark, data_dir).filter("NOT unwired")
    return sink_csv(broken_paths, folder, {name: name for name in REPAIR_COLUMNS})


def write_support_log(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Write all calls the target did not accept, including lookups, to a masked log and return the logged calls."""
    failed_calls = Inventory(spark, data_dir)["api_log"].filter(~is_accepted())
    folder = resolve_output_folder(spark, run.out_dir) / "logs" / f"support-{run.stamp}"
    return sink_audit_log(build_log_entries(failed_calls), folder).select(
        "call_id", "section", "ref", "status"
    )
