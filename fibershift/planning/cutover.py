"""Cutover planning: outage impact ranking, migration waves and pilot sampling."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sqrt,
    when,
    xxhash64,
)

from fibershift.functions.columns import fill_defaults
from fibershift.functions.documents import derive_telephony
from fibershift.operators.graph import connected_components, with_component
from fibershift.operators.joins import join_left_chain
from fibershift.operators.ordering import number_rows, rank_by_count
from fibershift.operators.skew import join_salted
from fibershift.plans.plant import get_cabinet_feeds, get_cabinets, trace_paths
from fibershift.session import truncate_lineage
from fibershift.sources.inventory import Inventory


def cabinet_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cabinets by the reservations an outage would affect: those whose trunk or splitter is in the cabinet."""
    inventory = Inventory(spark, data_dir)
    reservations = derive_telephony(inventory["reservation_onu"])
    paths = trace_paths(inventory, reservations)
    affected_reservations = paths.filter("has_cross_port").withColumn(
        "id_armarios", explode(array_distinct(array("id_armarios", "id_armario")))
    )
    aggregations = {
        "reservations": count("*"),
        "users": count_distinct("id_usuarios"),
        "naps": count_distinct(when(col("has_nap"), col("id_nap"))),
        "phone_onus": count_if("has_telephony"),
    }
    totals = affected_reservations.groupBy("id_armarios").agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    cabinet_impact = fill_defaults(
        join_salted(get_cabinets(inventory), totals, "id_armarios"),
        dict.fromkeys(aggregations, 0),
    )
    return rank_by_count(cabinet_impact, "reservations", "impact_rank")


def plan_migration_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group NAPs that are transitively connected by shared cabinets into waves, identified by their lowest NAP id.

    Only NAPs with multiple cabinets add connections, so connected components runs on the much smaller cabinet graph.
    """
    inventory = Inventory(spark, data_dir)
    naps = inventory["nap"].select("id_nap")
    feeds = truncate_lineage(
        join_salted(get_cabinet_feeds(inventory), naps, "id_nap", "left_semi")
    )
    representative_cabinets = feeds.groupBy("id_nap").agg(
        F.min("id_armarios").alias("home")
    )
    components = connected_components(
        join_salted(feeds, representative_cabinets, "id_nap").select(
            "id_armarios", "home"
        )
    )
    waves = (
        with_component(feeds, "id_armarios", components)
        .groupBy("component")
        .agg(
            F.min("id_nap").alias("wave_id"),
            count_distinct("id_nap").alias("wave_naps"),
            count_distinct("id_armarios").alias("wave_cabinets"),
        )
    )
    nap_waves = join_left_chain(
        naps,
        [
            (with_component(representative_cabinets, "home", components), "id_nap"),
            (waves, "component"),
        ],
    )
    singleton_defaults = {"wave_id": col("id_nap"), "wave_naps": 1, "wave_cabinets": 0}
    return fill_defaults(nap_waves, singleton_defaults).select(
        "id_nap", *singleton_defaults
    )


def sample_pilot_reservations(
    spark: SparkSession, data_dir: str, seed: int = 0, one_in: int = 50
) -> DataFrame:
    """Return a stratified sample of exactly one in ``one_in`` reservations, rounded up, per OLT and ONU model.

    Each reservation is scored by a seeded hash of its id and the lowest scores are selected, so the sample does not
    depend on row order or partitioning. Only rows below a score threshold are sorted. If that leaves a stratum short
    of its quota (probability below one in a trillion), sampling is retried with a wider margin.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1.")
    strata_columns = ["id_olt", "id_onu_type"]
    hash_score = xxhash64(lit(seed).cast("long"), "id_reservation_onu") / 2.0**64 + 0.5
    reservations = Inventory(spark, data_dir)["reservation_onu"].select(
        "id_reservation_onu", *strata_columns
    )
    stratum_sizes = reservations.groupBy(*strata_columns).agg(
        count("*").alias("stratum_size")
    )
    quotas = truncate_lineage(
        stratum_sizes.withColumn(
            "drawn", expr(f"(stratum_size - 1) DIV {one_in:d} + 1")
        )
    )
    expected_count = quotas.agg(F.sum("drawn")).first()[0] or 0
    reservations = join_salted(reservations, quotas, strata_columns, null_safe=True)
    for margin in itertools.count(10, 10):
        score_threshold = (col("drawn") + margin * (sqrt("drawn") + 5)) / col(
            "stratum_size"
        )
        candidates = reservations.withColumn("ticket", hash_score).filter(
            col("ticket") <= score_threshold
        )
        sampled = number_rows(
            candidates, ["ticket", "id_reservation_onu"], strata_columns
        ).filter("row_no <= drawn")
        if sampled.count() == expected_count:
            return sampled.select(*reservations.columns)
