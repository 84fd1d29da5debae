"""JSON logs partitioned by section. Secrets are always masked before writing."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit, ltrim, when

from fibershift.functions.clock import format_path_timestamp
from fibershift.functions.columns import first_matching_label
from fibershift.functions.jsontext import with_parsed_json
from fibershift.functions.masking import count_secrets, mask_plain_secrets, mask_secrets
from fibershift.plans.calls import deduplicate_calls, posts
from fibershift.run import Run
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import RESOURCES
from fibershift.storage import Folder, resolve_output_folder

WARNING_SECTION = "WARNING"
PROJECT_SECTION = "Project"
# Run log partitions with more entries than this are too long to read manually, so they are compressed.
MAX_PLAIN_ENTRIES = 1_000


def nullify_invalid_json(
    df: DataFrame, column: str, opening_chars: str = "{["
) -> DataFrame:
    """Keep only valid JSON starting with one of ``opening_chars``. Other values cannot be masked and become null."""
    has_valid_start = left(ltrim(column, lit(" \t\r\n")), lit(1)).isin(*opening_chars)
    is_valid = col("_parsed").isNotNull() & has_valid_start
    return (
        with_parsed_json(df, column, "_parsed")
        .withColumn(column, when(is_valid, col(column)))
        .drop("_parsed")
    )


def mask_log_secrets(entries: DataFrame) -> DataFrame:
    """Mask secrets in ``request`` and ``context`` (JSON we generate) and ``reply`` (arbitrary text), if present."""
    masked_cols = {
        name: mask_plain_secrets(name)
        for name in ("request", "context")
        if name in entries.columns
    }
    if "reply" in entries.columns:
        entries, masked_cols["reply"] = nullify_invalid_json(
            entries, "reply"
        ), mask_secrets("reply")
    return entries.withColumns(masked_cols)


class RunLog:
    """The log for one run timestamp. Each partition is written once, so a restart only adds the missing ones."""

    def __init__(self, out: Folder, time: datetime):
        self.folder = out / "logs" / f"log-{format_path_timestamp(time)}"

    def record(self, section: str, part: str, entries: DataFrame) -> None:
        """Log persisted documents with secrets masked. They are highly repetitive, so large partitions are gzipped."""
        codec = (
            "none" if entries.select().offset(MAX_PLAIN_ENTRIES).isEmpty() else "gzip"
        )
        writer = (
            mask_log_secrets(entries)
            .write.format("json")
            .options(ignoreNullFields=False, compression=codec)
        )
        self._place(section, part).write_once(writer)

    def note(self, section: str, part: str, **context: object) -> None:
        """Log a single entry of key-value metadata, such as a report path."""
        self._place(section, part).write_text(
            "note.json", json.dumps({"context": json.dumps(context)}) + "\n"
        )

    def warn(self, part: str, message: str) -> None:
        self.note(WARNING_SECTION, part, message=message)

    def _place(self, section: str, part: str) -> Folder:
        return self.folder / f"section={section}" / f"part={part}"


def sink_audit_log(entries: DataFrame, folder: Folder) -> DataFrame:
    """Mask ``request`` and ``reply`` (arbitrary text), write partitioned by ``section`` and return the written rows."""
    sanitized = nullify_invalid_json(
        nullify_invalid_json(entries, "request", "{"), "reply"
    )
    masked = sanitized.withColumns(
        {
            "request": mask_secrets("request"),
            "reply": mask_secrets("reply"),
            "secrets_masked": count_secrets("request"),
        }
    )
    folder.write_once(
        masked.write.format("json")
        .option("ignoreNullFields", False)
        .partitionBy("section")
    )
    return folder.spark.read.schema(masked.schema).json(folder.path)


def build_log_entries(api_log: DataFrame) -> DataFrame:
    """Deduplicate the logged calls and assign each to its resource's section."""
    section_conditions = {
        resource.section: col("resource") == resource.name
        for resource in RESOURCES
        if resource.section
    }
    section = first_matching_label(section_conditions, WARNING_SECTION).alias("section")
    return deduplicate_calls(
        api_log,
        "run_id",
        section,
        "ref",
        "status",
        "request",
        col("body").alias("reply"),
    )


def write_audit_log(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Write a masked, shareable log of earlier runs' POST requests, which were recorded with plaintext passwords."""
    entries = build_log_entries(posts(Inventory(spark, data_dir)["api_log"]))
    written = sink_audit_log(
        entries,
        resolve_output_folder(spark, run.out_dir) / "logs" / f"audit-{run.stamp}",
    )
    return written.selectExpr(
        "call_id",
        "run_id",
        "section",
        "ref",
        "status",
        "request AS masked_request",
        "secrets_masked",
    )
