"""Reconcile source reservations with target ONUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from fibershift.functions.columns import first_matching_label
from fibershift.functions.geo import COORDINATE_COLUMNS
from fibershift.functions.jsontext import json_number, json_string
from fibershift.functions.numbers import coerce_numeric
from fibershift.operators.filters import split_by_condition
from fibershift.operators.grouping import dedup_by_key, last_per_key
from fibershift.operators.projections import extract_nested_fields
from fibershift.operators.skew import join_salted
from fibershift.plans.calls import deduplicate_calls
from fibershift.plans.target import get_project_onus
from fibershift.reconciliation.positions import has_moved
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import ONUS
from fibershift.sources.responses import parse_created_records
from fibershift.sources.schemas import PORTS_SCHEMA
from fibershift.storage import BatchTable, resolve_output_folder, publish_version

MERGE_VALUE_COLUMNS = ("name", *COORDINATE_COLUMNS)
CHANGE_COLUMNS = ("id", "sent_at", "call_id", *MERGE_VALUE_COLUMNS)
# ``sent_at`` and ``call_id`` identify the POST that set the values, and are null if there was none.
MERGED_SCHEMA = (
    f"id bigint, pos bigint, name string, latitude double, longitude double, ports {PORTS_SCHEMA}, sensors array<string>, "
    "sent_at timestamp, call_id bigint, outcome string"
)


def reconcile_onus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the creates, updates and deletes needed for the target to have one correct ONU per MAC address.

    Writes the changes to ``onu_changes``, partitioned by action. Sends no requests.
    """
    inventory = Inventory(spark, data_dir)
    with_mac = inventory["reservation_onu"].filter("mac <> ''")
    reservations = with_mac.selectExpr(
        "id_reservation_onu", "mac AS name", *COORDINATE_COLUMNS
    )
    expected = coerce_numeric(
        dedup_by_key(reservations, "name", "id_reservation_onu"), COORDINATE_COLUMNS
    )
    actual = dedup_by_key(get_project_onus(inventory), "id", "pos").selectExpr(
        "id AS onu_id",
        "pos",
        "name",
        *(f"{axis} AS target_{axis}" for axis in COORDINATE_COLUMNS),
    )
    with_first_match = expected.join(
        actual.groupBy("name").agg(F.min("pos").alias("partner_pos")), "name", "left"
    )
    unmatched = with_first_match.filter("partner_pos IS NULL")
    combined = join_salted(actual, with_first_match, "name").unionByName(
        unmatched, allowMissingColumns=True
    )
    delete_conditions = {
        "DELETE_UNKNOWN": col("id_reservation_onu").isNull(),
        "DELETE_COPY": col("pos") > col("partner_pos"),
    }
    action = first_matching_label(
        {"CREATE": col("onu_id").isNull(), **delete_conditions, "UPDATE": has_moved()},
        "KEEP",
    )
    is_retained = ~col("action").isin(*delete_conditions)
    source_columns = {
        name: when(is_retained, col(name))
        for name in ("id_reservation_onu", *COORDINATE_COLUMNS)
    }
    changes = combined.withColumn("action", action).withColumns(source_columns)
    folder = resolve_output_folder(spark, out_dir) / "onu_changes"
    return publish_version(
        changes.select(
            "id_reservation_onu", "onu_id", "name", "action", *COORDINATE_COLUMNS
        ),
        folder,
        ["action"],
    )


def upsert_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change per id into the snapshot's last record for that id, preserving ports and sensors."""
    values = struct(*MERGE_VALUE_COLUMNS)
    base = last_per_key(snapshot, "id", "pos").select(
        "id", "pos", "ports", "sensors", values.alias("old")
    )
    latest_changes = last_per_key(changes, "id", ["sent_at", "call_id"]).select(
        "id", "sent_at", "call_id", values.alias("new")
    )
    outcome_conditions = {
        "INSERTED": col("old").isNull(),
        "UPDATED": col("new") != col("old"),
    }
    merged = base.join(latest_changes, "id", "full").withColumn(
        "values", coalesce("new", "old")
    )
    outcome = first_matching_label(outcome_conditions, "UNCHANGED").alias("outcome")
    return merged.select(
        "id", "pos", "values.*", "ports", "sensors", "sent_at", "call_id", outcome
    )


def merge_onu_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge accepted POSTs into the ONU snapshot and write the result as a new version under ``onu_snapshot``.

    Changes merged into earlier versions are kept unless a later POST supersedes them. ``outcome`` compares each row
    with the fetched snapshot. Responses without a parseable id are written to ``unreadable_onu_replies``.
    """
    inventory = Inventory(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    valid, invalid = split_by_condition(
        parse_created_records(inventory["api_log"], ONUS), col("target_id").isNotNull()
    )
    publish_version(
        deduplicate_calls(invalid, "resource", "ref", "body"),
        output_folder / "unreadable_onu_replies",
    )
    coordinates = {
        axis: json_number("record", f"$.{axis}") for axis in COORDINATE_COLUMNS
    }
    new_changes = valid.withColumns(
        {"id": col("target_id"), "name": json_string("record", "$.name"), **coordinates}
    )
    snapshot_table = BatchTable(output_folder / "onu_snapshot", MERGED_SCHEMA)
    previous_changes = snapshot_table.newest().filter("call_id IS NOT NULL")
    changes = new_changes.select(*CHANGE_COLUMNS).unionByName(
        previous_changes.select(*CHANGE_COLUMNS)
    )
    merged = snapshot_table.append(upsert_changes(get_project_onus(inventory), changes))
    return extract_nested_fields(merged, {"first_port_id": "ports.0.id"}).select(
        "id", *MERGE_VALUE_COLUMNS, "first_port_id", "outcome"
    )
