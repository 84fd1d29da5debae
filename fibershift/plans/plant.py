"""Trace subscriber paths through the source plant.

A reservation references a cross port, from which one branch leads to a NAP and another to a splitter::

    reservation - cross port - trunk - NAP outlet - NAP
                            `- splitter outlet - splitter

The narrow plant tables are joined with each other first, so the wide reservation rows are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fibershift.functions.columns import fill_defaults
from fibershift.operators.grouping import count_matches, dedup_by_key
from fibershift.operators.joins import (
    JoinStep,
    join_inner_chain,
    join_left_chain,
    join_reachable,
)
from fibershift.operators.ordering import number_rows
from fibershift.operators.skew import join_salted
from fibershift.sources.inventory import Inventory

# Columns that each table adds to a path; the first one is its join key.
LINK_COLUMNS = {
    "cross_port": ("id_cross_port", "id_troncales_nap", "id_splitter_salidas"),
    "troncales_nap": (
        "id_troncales_nap",
        "id_nap_salidas",
        "id_armarios",
        "codigo AS trunk_code",
    ),
    "nap_salidas": ("id_nap_salidas", "id_nap", "salida AS nap_outlet"),
    "nap": ("id_nap", "codigo AS nap_code"),
    "splitter_salidas": (
        "id_splitter_salidas",
        "id_splitter",
        "salida AS splitter_outlet",
    ),
    "splitter": (
        "id_splitter",
        "codigo AS splitter_code",
        "salidas",
        "id_armario",
        "codigo_troncal_nap",
    ),
}
PATH_TO_OUTLET = ("troncales_nap", "nap_salidas")
PATH_TO_NAP = (*PATH_TO_OUTLET, "nap")
PATH_TO_SPLITTER = ("splitter_salidas", "splitter")
FULL_PATH = (*PATH_TO_NAP, *PATH_TO_SPLITTER)
DEFAULT_OUTLETS = 2


def build_join_step(inventory: Inventory, table: str) -> JoinStep:
    """Build the join step for a plant table. After the join, ``has_<table>`` is true if matched and null otherwise."""
    columns = LINK_COLUMNS[table]
    return inventory[table].selectExpr(*columns, f"true AS has_{table}"), columns[0]


def trace_paths(
    inventory: Inventory, reservations: DataFrame, tables: Sequence[str] = FULL_PATH
) -> DataFrame:
    """Return one row per reservation, left-joined to ``tables`` as far as its foreign keys resolve."""
    cross_ports, join_key = build_join_step(inventory, "cross_port")
    return join_salted(
        reservations,
        join_left_chain(
            cross_ports, [build_join_step(inventory, table) for table in tables]
        ),
        join_key,
    )


def get_wired_cross_ports(inventory: Inventory, tables: Sequence[str]) -> DataFrame:
    """Return the cross ports inner-joined to each of ``tables``."""
    cross_ports, _ = build_join_step(inventory, "cross_port")
    return join_inner_chain(
        cross_ports, [build_join_step(inventory, table) for table in tables]
    )


def get_complete_paths(
    inventory: Inventory, reservations: DataFrame, tables: Sequence[str] = FULL_PATH
) -> DataFrame:
    """Return the reservations whose cross port resolves to a row in each of ``tables``, with the joined columns."""
    return join_salted(
        reservations, get_wired_cross_ports(inventory, tables), "id_cross_port", "inner"
    )


def get_requested_ports(inventory: Inventory) -> DataFrame:
    """Return the target port requested by each reservation that has a complete path.

    Splitter outputs are zero-indexed in the target, and the port number is derived from the NAP's outlet number.
    """
    paths = get_complete_paths(
        inventory,
        inventory["reservation_onu"].select(
            "id_reservation_onu", "id_cross_port", "mac"
        ),
    )
    port_number = (coalesce("nap_outlet", lit(0)).cast("long") - 1).alias("port_number")
    return paths.select(
        "id_reservation_onu",
        "mac",
        "nap_code",
        "id_splitter",
        "splitter_code",
        "nap_outlet",
        port_number,
    )


def is_unwired() -> Column:
    """Return whether a reservation has no cross port, which the source encodes as null or 0."""
    return col("id_cross_port").isNull() | (col("id_cross_port") <= 0)


def deduplicate_naps(inventory: Inventory) -> DataFrame:
    """Deduplicate NAPs by code, keeping the one with the lowest id to represent that code in the target."""
    return dedup_by_key(inventory["nap"], "codigo", "id_nap")


def get_cabinets(inventory: Inventory) -> DataFrame:
    """Return the cabinets, with ``id`` renamed to match the trunks' foreign key."""
    return inventory["armarios"].withColumnRenamed("id", "id_armarios")


def get_feeds(inventory: Inventory) -> DataFrame:
    """Return the distinct (``id_nap``, ``id_armarios``) pairs referenced by trunks. Either key may be orphaned."""
    trunks, _ = build_join_step(inventory, "troncales_nap")
    trunk_outlets = join_inner_chain(
        trunks, [build_join_step(inventory, "nap_salidas")]
    )
    return (
        trunk_outlets.select("id_nap", "id_armarios")
        .filter("id_nap IS NOT NULL AND id_armarios IS NOT NULL")
        .distinct()
    )


def get_cabinet_feeds(inventory: Inventory) -> DataFrame:
    """Return the feeds whose cabinet exists."""
    return join_salted(
        get_feeds(inventory), get_cabinets(inventory), "id_armarios", "left_semi"
    )


def get_cabinet_splitters(inventory: Inventory) -> DataFrame:
    """Return the splitters whose cabinet exists, filling missing outlet counts with the default."""
    splitters = inventory["splitter"].selectExpr(
        "id_splitter",
        "id_armario AS id_armarios",
        "codigo AS splitter_code",
        "salidas AS outlets",
    )
    cabinet_splitters = join_salted(
        splitters, get_cabinets(inventory), "id_armarios", "left_semi"
    )
    return fill_defaults(cabinet_splitters, {"outlets": DEFAULT_OUTLETS})


def join_reachable_splitters(inventory: Inventory, naps: DataFrame) -> DataFrame:
    """Join each of ``naps`` to every splitter of every cabinet that feeds it."""
    return join_reachable(
        naps,
        get_feeds(inventory),
        get_cabinet_splitters(inventory),
        ("id_nap", "id_armarios"),
    )


def get_exact_requested_ports(inventory: Inventory) -> DataFrame:
    """Extend ``get_requested_ports`` with ``namesake_no``, which disambiguates same-code splitters in a CTO document."""
    nap_splitters = join_reachable_splitters(
        inventory,
        deduplicate_naps(inventory).selectExpr("id_nap", "codigo AS nap_code"),
    )
    ranked_splitters = number_rows(
        nap_splitters, "id_splitter", ["id_nap", "splitter_code"], "namesake_no"
    )
    join_keys = ["nap_code", "id_splitter"]
    return join_salted(
        get_requested_ports(inventory),
        ranked_splitters.select(*join_keys, "namesake_no"),
        join_keys,
    )


def compute_outlet_usage(inventory: Inventory) -> DataFrame:
    """Return every NAP outlet with its ``reservations`` count and whether it is ``fed`` by a trunk.

    Counts are pre-aggregated before each join, so individual reservation rows are never joined.
    """
    port_counts = count_matches(
        inventory["cross_port"],
        inventory["reservation_onu"],
        "id_cross_port",
        "reservations",
    )
    total_reservations = F.sum("reservations").alias("reservations")
    trunks = join_salted(
        inventory["troncales_nap"],
        port_counts.groupBy("id_troncales_nap").agg(total_reservations),
        "id_troncales_nap",
    )
    usage = trunks.groupBy("id_nap_salidas").agg(
        total_reservations, lit(True).alias("fed")
    )
    outlets = join_salted(inventory["nap_salidas"], usage, "id_nap_salidas")
    return fill_defaults(outlets, {"fed": False, "reservations": 0})
