"""Load CTOs from the source's network access points (NAPs), each with its reachable splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from fibershift.functions.clock import add_run_timestamp
from fibershift.functions.documents import document, port_names, splitter_ports
from fibershift.functions.geo import COORDINATE_COLUMNS
from fibershift.functions.numbers import coerce_numeric
from fibershift.functions.text import or_empty
from fibershift.loads.loader import LoadSpec, build_outbox, run_load
from fibershift.operators.grouping import nest_children
from fibershift.operators.ordering import paginate
from fibershift.plans.plant import deduplicate_naps, join_reachable_splitters
from fibershift.run import Run
from fibershift.session import get_parallelism
from fibershift.sinks.delivery import build_payloads
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import CTOS

COLUMNS = ("id_nap", "name", "note", "latitude", "longitude", "created_date")
SPLITTER_COLUMNS = ("id_splitter", "splitter_code", "outlets")

# Constant fields of the CTO and splitter documents.
CTO_CONSTANTS = {
    "id": None,
    "address": "",
    "connectorType": None,
    "lastModifiedDate": None,
    "installation": "AIR_POLE",
    "operationalStatus": "PENDING",
    "origin": "MANUAL",
    "referencePoint": "",
    "status": "ACTIVE",
    "type": 193,
    "sensors": [],
}
SPLITTER_CONSTANTS = {
    "id": None,
    "address": "",
    "connectorType": 1,
    "connectorized": True,
    "latitude": 0,
    "longitude": 0,
    "level": "ACCESS",
    "origin": "MANUAL",
}


def splitter_type(outlets: Column) -> Column:
    return concat(lit("SPLITTER_1X"), outlets.cast("string"))


def balancing(outlets: Column) -> Column:
    """Return the split ratio for 1x2 splitters and null for all others."""
    return when(outlets == 2, "BALANCING_50x50")


def splitter_document(splitter: Column) -> Column:
    """Build a splitter document from a struct of ``SPLITTER_COLUMNS``."""
    code = splitter["splitter_code"]
    outlets = splitter["outlets"]
    fields = {
        "name": or_empty(code),
        "visibleName": code,
        "type": splitter_type(outlets),
        "balancing": balancing(outlets),
        "ports": splitter_ports(outlets),
    }
    return document(SPLITTER_CONSTANTS | fields)


def cto_outbox(inventory: Inventory, run: Run) -> DataFrame:
    """Build one document per NAP code.

    Ports are generated after the shuffle, so only splitter codes and outlet counts are shuffled.
    """
    unique_naps = deduplicate_naps(inventory).withColumnsRenamed(
        {"codigo": "name", "comentario": "note"}
    )
    naps = paginate(unique_naps, "id_nap", run.page)
    splitters = join_reachable_splitters(inventory, naps.select("id_nap"))
    nested = nest_children(
        naps, splitters, "id_nap", "id_splitter", "splitters", struct(*SPLITTER_COLUMNS)
    )
    # Repartition explicitly: each row grows about 100x when rendered as a document, which AQE cannot predict.
    repartitioned = nested.repartition(get_parallelism(inventory.spark), "id_nap")
    rows = add_run_timestamp(
        coerce_numeric(repartitioned, COORDINATE_COLUMNS), run.time
    )
    fields = {
        "name": col("name"),
        "note": col("note"),
        "latitude": col("latitude"),
        "longitude": col("longitude"),
        "createdDate": col("created_date"),
        "splitters": transform("splitters", splitter_document),
    }
    payloads = build_payloads(rows, CTO_CONSTANTS | fields, "id_nap", "name")
    return build_outbox(payloads, [*COLUMNS, "splitters"])


CTO_LOAD = LoadSpec(CTOS, cto_outbox)


def migrate_ctos(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Load one CTO per NAP code, using the NAP with the lowest id and all splitters in its upstream cabinets."""
    outbox = run_load(spark, data_dir, run, CTO_LOAD)
    has_splitter = col("splitter").isNotNull()
    outlets = col("splitter.outlets")
    return outbox.select(
        *COLUMNS, posexplode_outer("splitters").alias("place", "splitter")
    ).select(
        *COLUMNS,
        "splitter.id_splitter",
        (col("place") + 1).alias("splitter_no"),
        when(has_splitter, or_empty("splitter.splitter_code")).alias("splitter_name"),
        splitter_type(outlets).alias("splitter_type"),
        balancing(outlets).alias("balancing"),
        when(has_splitter, array_join(port_names(outlets), ",")).alias("port_names"),
    )
