"""Identify the target project used by each previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, nullif, when

from fibershift.functions.jsontext import json_integer, json_text, with_parsed_json
from fibershift.operators.grouping import dedup_by_key
from fibershift.plans.calls import deduplicate_calls, filter_get_calls, is_post
from fibershift.run import Run
from fibershift.session import map_concurrently
from fibershift.sinks.audit_log import PROJECT_SECTION, WARNING_SECTION, RunLog
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import PROJECTS
from fibershift.storage import resolve_output_folder


def run_projects(log: DataFrame) -> DataFrame:
    """Return the first project from each run's first lookup, falling back to the full response if it is valid JSON."""
    runs = (
        deduplicate_calls(log, "run_id", "method")
        .groupBy("run_id")
        .agg(count_if(is_post()).alias("posts"))
    )
    first_lookups = dedup_by_key(
        filter_get_calls(log, PROJECTS), "run_id", ["sent_at", "call_id"]
    ).select("run_id", "call_id", "body")
    parsed = with_parsed_json(
        runs.join(first_lookups, "run_id", "left"), "body", "reply"
    )
    has_project = col("project_id").isNotNull()
    details = when(has_project, json_text("reply", "$.items[0]")).when(
        col("reply").isNotNull(), col("body")
    )
    return parsed.withColumn(
        "project_id", nullif(json_integer("reply", "$.items[0].id"), lit(0))
    ).select(
        "run_id",
        "call_id",
        when(has_project, PROJECT_SECTION).otherwise(WARNING_SECTION).alias("section"),
        "project_id",
        details.alias("details"),
        "posts",
    )


def log_run_projects(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Log each previous run's project details, or a warning if the run, and therefore its POSTs, had no project."""
    output_dir = resolve_output_folder(spark, run.out_dir)
    projects = (output_dir / "run_projects" / run.stamp).store(
        run_projects(Inventory(spark, data_dir)["api_log"])
    )

    def write_section(section: str) -> None:
        entries = (
            projects.filter(col("section") == section)
            .drop("section")
            .withColumnRenamed("details", "reply")
        )
        RunLog(output_dir, run.time).record(section, "earlier-runs", entries)

    map_concurrently(spark, write_section, (PROJECT_SECTION, WARNING_SECTION))
    return projects
