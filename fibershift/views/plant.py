"""Views of the intermediate steps that transform the source plant tables into CTO documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, lit

from fibershift.functions.clock import add_run_timestamp
from fibershift.functions.documents import generate_ports
from fibershift.functions.jsontext import flatten_nested_json
from fibershift.loads.ctos import CTO_CONSTANTS
from fibershift.operators.grouping import nest_children
from fibershift.operators.ordering import page_rows, sort_by
from fibershift.operators.projections import project_rename
from fibershift.plans.plant import (
    get_cabinet_splitters,
    get_cabinets,
    deduplicate_naps,
    get_requested_ports,
    join_reachable_splitters,
)
from fibershift.reports.layouts import with_trunk_endpoints
from fibershift.run import Run
from fibershift.sources.database import scan_table
from fibershift.sources.inventory import Inventory


def cabinet_trunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trunks with a non-null cabinet ID. Only these link splitters to a CTO."""
    columns = ("id_troncales_nap", "id_armarios", "codigo")
    return scan_table(
        spark, data_dir, "troncales_nap", columns, col("id_armarios").isNotNull()
    )


def street_box_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all NAPs with their columns mapped to the target schema."""
    column_mapping = {
        "id_nap": "id_nap",
        "name": "codigo",
        "note": "comentario",
        "origin": lit(CTO_CONSTANTS["origin"]),
    }
    return project_rename(Inventory(spark, data_dir)["nap"], column_mapping)


def naps_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NAPs deduplicated by code."""
    return deduplicate_naps(Inventory(spark, data_dir))


def naps_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all NAPs sorted by ID, the pagination order of the CTO load."""
    return sort_by(
        Inventory(spark, data_dir)["nap"].select("id_nap", "codigo"), "id_nap"
    )


def nap_page(
    spark: SparkSession, data_dir: str, limit: int = 100, offset: int = 0
) -> DataFrame:
    """Return the NAPs in one page of the CTO load."""
    return page_rows(
        deduplicate_naps(Inventory(spark, data_dir)).select("id_nap", "codigo"),
        "id_nap",
        limit,
        offset,
    )


def creation_dates(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return the creation date a run assigns to each CTO and the timestamp that identifies the run's log."""
    naps_df = deduplicate_naps(Inventory(spark, data_dir)).select(
        "id_nap", lit(run.stamp).alias("log_stamp")
    )
    return add_run_timestamp(naps_df, run.time)


def splitters_in_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each NAP to the splitters in its upstream cabinets."""
    inventory = Inventory(spark, data_dir)
    return join_reachable_splitters(inventory, inventory["nap"].select("id_nap"))


def cabinet_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cabinet with a JSON array of its splitter counts by size."""
    inventory = Inventory(spark, data_dir)
    size_counts_df = (
        get_cabinet_splitters(inventory)
        .groupBy("id_armarios", "outlets")
        .agg(count("*").alias("splitters"))
    )
    return flatten_nested_json(
        nest_children(
            get_cabinets(inventory), size_counts_df, "id_armarios", "outlets", "sizes"
        ),
        "sizes",
    )


def generated_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ports that the CTO load generates for each splitter."""
    splitters_df = generate_ports(
        get_cabinet_splitters(Inventory(spark, data_dir)), "outlets"
    )
    return splitters_df.select("id_splitter", inline("ports")).select(
        "id_splitter", "name", "type", "status"
    )


def claimed_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested CTO, splitter and port number for each reservation with a complete path."""
    return get_requested_ports(Inventory(spark, data_dir))


def trunk_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints (NAP outlet and cabinet) of each reservation's trunk."""
    inventory = Inventory(spark, data_dir)
    return with_trunk_endpoints(inventory, inventory["reservation_onu"]).select(
        "id_reservation_onu", "saida_nap", "armario"
    )
