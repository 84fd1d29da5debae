"""Views of the target system's records and how the loads join source records to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit

from fibershift.functions.documents import build_link_arrays
from fibershift.functions.jsontext import flatten_nested_json
from fibershift.loads.activations import with_target_olt
from fibershift.loads.fibers import (
    select_onus_for_run,
    build_fiber_rows,
    get_undelivered_macs,
)
from fibershift.loads.packages import with_management_vlan
from fibershift.operators.filters import filter_in_list, split_by_condition
from fibershift.operators.joins import join_cross_system, find_unmatched_rows
from fibershift.operators.ordering import page_snapshot
from fibershift.operators.ports import join_nested_port
from fibershift.operators.projections import extract_nested_fields
from fibershift.operators.projects import filter_by_first_project
from fibershift.operators.skew import join_salted
from fibershift.plans.calls import deduplicate_calls, filter_get_calls, is_accepted
from fibershift.plans.plant import get_requested_ports
from fibershift.plans.subscribers import get_olts, onu_models
from fibershift.plans.target import (
    get_first_cto_per_code,
    get_project_ctos,
    get_project_onus,
)
from fibershift.run import Run
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import OLTS
from fibershift.sources.responses import build_record_columns, scan_json_collection


def project_street_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CTOs in the active project. All loads ignore CTOs from other projects."""
    inventory = Inventory(spark, data_dir)
    return filter_by_first_project(
        inventory["target_ctos"], inventory["target_projects"]
    ).drop("splitters")


def cto_page(
    spark: SparkSession, data_dir: str, limit: int = 100, offset: int = 0
) -> DataFrame:
    """Return the CTOs covered by one page of the ONU load."""
    return page_snapshot(
        get_project_ctos(Inventory(spark, data_dir)).select("pos", "id", "name"),
        limit,
        offset,
    )


def cto_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CTO's splitters and ports as a JSON string."""
    return flatten_nested_json(
        get_project_ctos(Inventory(spark, data_dir)).select("pos", "name", "splitters"),
        "splitters",
    )


def onu_uplinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ONU's first port, where its fibre terminates."""
    field_paths = {"port_id": "ports.0.id", "port_name": "ports.0.name"}
    return extract_nested_fields(
        get_project_onus(Inventory(spark, data_dir)), field_paths
    ).select("pos", *field_paths)


def onu_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ONU with the count and lowest ID of the reservations matching its MAC, or nulls if none match."""
    inventory = Inventory(spark, data_dir)
    grouped_by_mac = inventory["reservation_onu"].groupBy("mac")
    mac_stats_df = grouped_by_mac.agg(
        count("*").alias("reservations"),
        F.min("id_reservation_onu").alias("first_reservation"),
    )
    return join_cross_system(
        get_project_onus(inventory).select("pos", "name"),
        mac_stats_df,
        {"name": "mac"},
        "left",
    )


def fetched_olts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLT records parsed from successful GET responses in earlier runs."""
    responses_df = filter_get_calls(Inventory(spark, data_dir)["api_log"], OLTS).filter(
        is_accepted()
    )
    return deduplicate_calls(
        scan_json_collection(responses_df, "content"),
        "record_no",
        *build_record_columns(["id", "ip_address"]),
    )


def reservation_olts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target OLT ID for each reservation."""
    inventory = Inventory(spark, data_dir)
    joined_df = join_salted(
        inventory["reservation_onu"],
        with_target_olt(inventory, get_olts(inventory)),
        "id_olt",
    )
    return joined_df.select("id_reservation_onu", "olt_ip", "olt_id")


def management_vlans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the management VLAN for each target ONU."""
    inventory = Inventory(spark, data_dir)
    return with_management_vlan(
        inventory, get_project_onus(inventory).select("pos", "name")
    )


def model_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations with their target ONU type ID and a status: ``READY``, or ``UNKNOWN_MODEL`` if unmatched."""
    inventory = Inventory(spark, data_dir)
    joined_df = join_salted(
        inventory["reservation_onu"], onu_models(inventory), "id_onu_type"
    )
    matched_df, unmatched_df = split_by_condition(
        joined_df.select("id_reservation_onu", "model", "type_id"),
        col("type_id").isNotNull(),
    )
    return matched_df.withColumn("status", lit("READY")).unionByName(
        unmatched_df.withColumn("status", lit("UNKNOWN_MODEL"))
    )


def unloaded_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations with a complete path whose CTO (checked first) or ONU is not yet in the target."""
    inventory = Inventory(spark, data_dir)
    dependencies = {
        "CTO": (get_project_ctos(inventory).selectExpr("name AS nap_code"), "nap_code"),
        "ONU": (get_project_onus(inventory).selectExpr("name AS mac"), "mac"),
    }
    return find_unmatched_rows(
        get_requested_ports(inventory).select("id_reservation_onu", "nap_code", "mac"),
        dependencies,
        "waits_for",
    )


def reservations_to_reconnect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reservations that a retry of the failed fibres would process."""
    inventory = Inventory(spark, data_dir)
    reservations_df = inventory["reservation_onu"].select("id_reservation_onu", "mac")
    return filter_in_list(
        reservations_df, "mac", get_undelivered_macs(inventory["api_log"])
    )


def subscriber_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target ports matched to each reservation, whether or not its ONU has been loaded."""
    inventory = Inventory(spark, data_dir)
    matched_df = join_nested_port(
        get_requested_ports(inventory), get_first_cto_per_code(inventory)
    ).filter("port IS NOT NULL")
    return matched_df.selectExpr(
        "id_reservation_onu",
        "cto_id",
        "splitter_no",
        "port.id AS port_id",
        "port.name AS port_name",
    )


def fiber_ends(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return the two endpoint ports of each fibre, each with its waypoint."""
    inventory = Inventory(spark, data_dir)
    fibers_df = build_fiber_rows(inventory, select_onus_for_run(inventory, run)).filter(
        "input_count > 0"
    )
    links_df = build_link_arrays(
        fibers_df.withColumn("input_port_names", array("input_port_name"))
    )
    ports_df = links_df.select("onu_pos", "way_points", explode("ports").alias("port"))
    endpoints_df = ports_df.withColumn(
        "point", expr("way_points[int(port.type = 'INPUT')]")
    )
    return endpoints_df.select("onu_pos", "port.name", "port.type", "point.*")
