"""Capacity and utilisation reports for NAPs and OLTs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

from fibershift.functions.columns import fill_defaults
from fibershift.operators.grouping import subtotals
from fibershift.operators.lookups import lookup_first_match
from fibershift.operators.skew import join_salted
from fibershift.plans.plant import compute_outlet_usage
from fibershift.plans.subscribers import get_internet_bridges
from fibershift.sources.inventory import Inventory

PON_LEVELS = {
    "PORT": ("id_olt", "cardpon", "portpon"),
    "SLOT": ("id_olt", "cardpon"),
    "OLT": ("id_olt",),
    "ALL": (),
}
# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def compute_nap_usage(inventory: Inventory) -> DataFrame:
    """Return every NAP with its outlet counts (``outlets``, ``fed``, ``taken``, ``free``) and ``reservations`` count."""
    aggregations = {
        "outlets": count("*"),
        "fed": count_if("fed"),
        "taken": count_if(col("reservations") > 0),
        "free": count_if(col("reservations") == 0),
        "reservations": F.sum("reservations"),
    }
    totals = (
        compute_outlet_usage(inventory)
        .groupBy("id_nap")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    )
    return fill_defaults(
        join_salted(inventory["nap"], totals, "id_nap"), dict.fromkeys(aggregations, 0)
    )


def nap_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total, trunk-fed, occupied and free outlets of each NAP, along with its occupancy rate."""
    return compute_nap_usage(Inventory(spark, data_dir)).selectExpr(
        "id_nap",
        "codigo",
        "outlets",
        "fed",
        "taken",
        "free",
        "reservations",
        "try_divide(taken, outlets) AS occupancy",
    )


def pon_port_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate terminals, users and subscribed bandwidth per OLT port, with slot, OLT and overall rollups."""
    inventory = Inventory(spark, data_dir)
    reservations = lookup_first_match(
        inventory["reservation_onu"],
        get_internet_bridges(inventory),
        "id_onu_profile",
        "id",
    )
    aggregations = {
        "onus": count("*"),
        "users": count_distinct("id_usuarios"),
        "bw_down": F.sum("bw_down"),
        "bw_up": F.sum("bw_up"),
    }
    return subtotals(reservations, PON_LEVELS, aggregations)


def _estimate_distinct(column: str) -> Column:
    # Hash the values first, because the HLL sketch ignores empty strings.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, HLL_LG_CONFIG_K))


def approx_olt_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and devices per OLT and overall. Only fixed-size HLL sketches are shuffled."""
    aggregations = {
        "reservations": count("*"),
        "users": _estimate_distinct("id_usuarios"),
        "macs": _estimate_distinct("mac"),
    }
    return subtotals(
        Inventory(spark, data_dir)["reservation_onu"],
        {"OLT": ("id_olt",), "ALL": ()},
        aggregations,
    )
