"""Reconcile target splitter ports with the subscribers assigned to them in the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from fibershift.functions.numbers import extract_number
from fibershift.operators.filters import filter_not_null
from fibershift.operators.grouping import count_matches
from fibershift.operators.ports import (
    OUTPUT_PORT_PREFIX,
    explode_cto_splitters,
    find_port,
    join_nested_port,
    build_port_search_text,
)
from fibershift.plans.plant import get_requested_ports
from fibershift.plans.target import get_first_cto_per_code, get_project_ctos
from fibershift.sources.inventory import Inventory


def target_port_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CTO port in the current project with the number of reservations assigned to it."""
    inventory = Inventory(spark, data_dir)
    splitters = explode_cto_splitters(
        get_project_ctos(inventory).selectExpr(
            "pos AS cto_pos", "name AS nap_code", "splitters"
        )
    )
    exploded = splitters.select("*", posexplode("ports").alias("place", "port")).drop(
        "ports"
    )
    ports = exploded.withColumn(
        "port_number",
        extract_number("port.name", f"{OUTPUT_PORT_PREFIX}([0-9]+)", "long"),
    )
    requested_ports = filter_not_null(get_requested_ports(inventory), "nap_outlet")
    return count_matches(
        ports, requested_ports, ["nap_code", "splitter_code", "port_number"], "claims"
    ).selectExpr(
        "cto_pos",
        "splitter_no",
        "place + 1 AS port_no",
        "port.id AS port_id",
        "port.name AS port_name",
        "port_number AS output_number",
        "claims",
    )


def compare_port_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact port number matching with the substring matching used by older runs.

    A difference means that an older run connected the fiber to the wrong port or missed it.
    """
    inventory = Inventory(spark, data_dir)
    joined = join_nested_port(
        get_requested_ports(inventory),
        get_first_cto_per_code(inventory).select("nap_code", "splitters"),
    )
    return joined.select(
        "id_reservation_onu",
        "splitter_no",
        build_port_search_text().alias("sought"),
        col("port.id").alias("whole_port_id"),
        find_port("substring")["id"].alias("substring_port_id"),
    ).withColumn("differs", expr("NOT whole_port_id <=> substring_port_id"))
