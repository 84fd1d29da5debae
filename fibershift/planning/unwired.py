"""Find free outlets, or candidate sites for new NAPs, for unwired terminals.

Distances are computed between distinct points, so co-located rows add no extra cost. Where NAPs are dense, the
search starts with a small radius and expands only for terminals that still need matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, sequence

from fibershift.functions.geo import parse_valid_coordinates, round_to_metres
from fibershift.operators.grouping import count_matches, first_per_key, union_all
from fibershift.operators.joins import join_inner_chain
from fibershift.operators.matching import match_greedily
from fibershift.operators.ordering import number_rows
from fibershift.operators.skew import join_salted
from fibershift.operators.spatial import (
    join_within_radius,
    cluster_by_distance,
    compute_search_radii,
)
from fibershift.planning.capacity import compute_nap_usage
from fibershift.plans.plant import is_unwired
from fibershift.session import truncate_lineage
from fibershift.sources.inventory import Inventory

MAX_DROP_M = 300
NEIGHBOUR_DISTANCE_M = 60.0
MIN_CLUSTER_SIZE = 5
# Maximum size of a full cross join between the terminals at one location and the NAPs at another.
MAX_DIRECT_PAIRS = 64


def get_unwired_terminals(inventory: Inventory) -> DataFrame:
    """Return reservations that have valid coordinates (``point``) but no cross port."""
    return parse_valid_coordinates(
        inventory["reservation_onu"].filter(is_unwired())
    ).select("id_reservation_onu", "point")


def get_available_naps(inventory: Inventory) -> DataFrame:
    """Return NAPs that have valid coordinates (``box``) and at least one free outlet."""
    return parse_valid_coordinates(
        compute_nap_usage(inventory).filter("free > 0"), "box"
    ).selectExpr("id_nap", "box", "free AS free_outlets")


def _join_within_reach(points: DataFrame, naps: DataFrame, radius_m: int) -> DataFrame:
    """Return (``point``, ``box``) pairs whose distance, rounded to whole metres, is at most ``radius_m``."""
    nearby_pairs = join_within_radius(points, "point", naps, "box", radius_m + 0.5)
    return nearby_pairs.withColumn("distance_m", round_to_metres("distance_m")).filter(
        col("distance_m") <= radius_m
    )


def nearest_free_nap(
    spark: SparkSession, data_dir: str, choices: int = 3, max_drop_m: int = MAX_DROP_M
) -> DataFrame:
    """Return the nearest NAPs with a free outlet for each unwired terminal, without consuming any capacity."""
    inventory = Inventory(spark, data_dir)
    terminals = get_unwired_terminals(inventory)
    # Ties are broken by id, so only the lowest ids among co-located NAPs can appear in the result.
    naps = truncate_lineage(
        first_per_key(
            get_available_naps(inventory), "box", "id_nap", choices, "place"
        ).drop("place")
    )

    def find_nearest_naps(points: DataFrame, radius_m: int) -> DataFrame:
        nearby_pairs = _join_within_reach(points, naps, radius_m).drop("box")
        return first_per_key(
            nearby_pairs, "point", ["distance_m", "id_nap"], choices, "choice"
        )

    pending_points = terminals.select("point").distinct()
    results = []
    for radius_m in compute_search_radii(naps, "box", max_drop_m)[:-1]:
        matches = truncate_lineage(find_nearest_naps(pending_points, radius_m))
        completed_points = matches.filter(col("choice") == choices).select("point")
        results.append(matches.join(completed_points, "point", "left_semi"))
        pending_points = truncate_lineage(
            pending_points.join(completed_points, "point", "left_anti")
        )
    return join_salted(
        terminals,
        union_all([*results, find_nearest_naps(pending_points, max_drop_m)]),
        "point",
        "inner",
    ).select("id_reservation_onu", "choice", "id_nap", "distance_m", "free_outlets")


def _build_cumulative_total_step(
    nearby_pairs: DataFrame, location_col: str, value_col: str, output_col: str
) -> tuple[DataFrame, list[str]]:
    """Build a join step that adds the running total of ``value_col`` per ``location_col``, ordered by distance."""
    join_keys = [location_col, "distance_m"]
    running_total = F.sum(F.sum(value_col)).over(
        Window.partitionBy(location_col).orderBy("distance_m")
    )
    return (
        nearby_pairs.groupBy(*join_keys).agg(running_total.alias(output_col)),
        join_keys,
    )


def _prune_dense_pairs(
    dense_pairs: DataFrame,
    nearby_pairs: DataFrame,
    terminals: DataFrame,
    naps: DataFrame,
) -> DataFrame:
    """Expand dense location pairs into only those terminal-NAP pairs that could be matched.

    Co-located terminals are matched in id order, and co-located outlets are allocated in NAP id order. The n-th
    terminal therefore gets the n-th outlet, unless earlier terminals were matched to other outlets at least as close,
    or other terminals at least as close took outlets first. Those two counts bound the range of possible outlets.
    """
    ranked_terminals = number_rows(
        join_salted(terminals, dense_pairs, "point", "left_semi"),
        "id_reservation_onu",
        "point",
        "turn",
    )
    ranked_naps = number_rows(
        join_salted(naps, dense_pairs, "box", "left_semi"), "id_nap", "box", "box_no"
    )
    exploded_outlets = ranked_naps.selectExpr(
        "box", "box_no", "explode(sequence(1, free_outlets)) AS own_no"
    )
    ranked_outlets = number_rows(exploded_outlets, ["box_no", "own_no"], "box").select(
        "box", "row_no", "box_no"
    )
    supply_demand_steps = [
        _build_cumulative_total_step(nearby_pairs, "point", "outlets", "supply"),
        _build_cumulative_total_step(nearby_pairs, "box", "terminals", "demand"),
    ]
    outlet_ranges = join_inner_chain(
        dense_pairs, [*supply_demand_steps, (ranked_terminals, "point")]
    ).selectExpr(
        "id_reservation_onu",
        "box",
        "distance_m",
        "greatest(1, turn - (supply - outlets)) AS first_outlet",
        "least(outlets, turn + (demand - terminals)) AS last_outlet",
    )
    bound_steps = [
        (
            ranked_outlets.toDF("box", f"{bound}_outlet", f"{bound}_box"),
            ["box", f"{bound}_outlet"],
        )
        for bound in ("first", "last")
    ]
    nap_ranges = join_inner_chain(
        outlet_ranges.filter("first_outlet <= last_outlet"), bound_steps
    )
    candidates = nap_ranges.withColumn(
        "box_no", explode(sequence("first_box", "last_box"))
    )
    return join_salted(candidates, ranked_naps, ["box", "box_no"])


def build_eligible_pairs(
    terminals: DataFrame, naps: DataFrame, radius_m: int
) -> DataFrame:
    """Return candidate terminal-NAP pairs within ``radius_m``, in the schema that ``match_greedily`` expects."""
    terminal_locations = terminals.groupBy("point").agg(count("*").alias("terminals"))
    nap_locations = naps.groupBy("box").agg(
        count("*").alias("boxes"), F.sum("free_outlets").alias("outlets")
    )
    nearby_pairs = truncate_lineage(
        _join_within_reach(terminal_locations, nap_locations, radius_m)
    )
    is_dense = col("terminals") > MAX_DIRECT_PAIRS / col("boxes")
    candidate_dfs = [
        join_salted(
            join_salted(nearby_pairs.filter(~is_dense), terminals, "point"), naps, "box"
        )
    ]
    if not nearby_pairs.filter(is_dense).isEmpty():
        candidate_dfs.append(
            _prune_dense_pairs(
                nearby_pairs.filter(is_dense), nearby_pairs, terminals, naps
            )
        )
    # The area key orders NAPs by 0.1-degree latitude band, then from west to east.
    area_expr = "floor(box.latitude * 10) * 360 + box.longitude AS area"
    matching_exprs = (
        "id_reservation_onu AS seeker",
        "id_nap AS provider",
        "distance_m AS cost",
        "free_outlets AS capacity",
    )
    return union_all(
        pairs.selectExpr(*matching_exprs, area_expr) for pairs in candidate_dfs
    )


def assign_free_outlets(
    spark: SparkSession, data_dir: str, max_drop_m: int = MAX_DROP_M
) -> DataFrame:
    """Greedily assign free outlets to unwired terminals, closest pairs first. Unmatched terminals get nulls."""
    inventory = Inventory(spark, data_dir)
    terminals = truncate_lineage(get_unwired_terminals(inventory))
    naps = truncate_lineage(get_available_naps(inventory))
    unassigned, assignments = terminals, []
    for radius_m in compute_search_radii(naps, "box", max_drop_m):
        if assignments:
            unassigned = truncate_lineage(
                unassigned.join(assignments[-1], "id_reservation_onu", "left_anti")
            )
            naps_with_capacity = count_matches(
                naps, assignments[-1], "id_nap", "used"
            ).filter("used < free_outlets")
            naps = truncate_lineage(
                naps_with_capacity.selectExpr(
                    "id_nap", "box", "free_outlets - used AS free_outlets"
                )
            )
        matches = match_greedily(build_eligible_pairs(unassigned, naps, radius_m))
        assignments.append(matches.toDF("id_reservation_onu", "id_nap", "distance_m"))
    return terminals.select("id_reservation_onu").join(
        union_all(assignments), "id_reservation_onu", "left"
    )


def cluster_unwired_onus(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = NEIGHBOUR_DISTANCE_M,
    min_size: int = MIN_CLUSTER_SIZE,
) -> DataFrame:
    """Cluster unwired terminals by single linkage. The cluster centroids are candidate sites for new NAPs."""
    terminals = get_unwired_terminals(Inventory(spark, data_dir))
    sites = terminals.groupBy("point").agg(
        F.min("id_reservation_onu").alias("node"), count("*").alias("n")
    )
    clustered_sites = cluster_by_distance(sites, radius_m)
    clusters = clustered_sites.groupBy("component").agg(
        F.min("node").alias("pocket_id"),
        F.sum("n").alias("pocket_size"),
        expr("sum(point.latitude * n) / sum(n) AS site_latitude"),
        expr("sum(point.longitude * n) / sum(n) AS site_longitude"),
    )
    large_cluster_sites = join_salted(
        clustered_sites,
        clusters.filter(col("pocket_size") >= min_size),
        "component",
        "inner",
    )
    return join_salted(terminals, large_cluster_sites, "point", "inner").select(
        "id_reservation_onu",
        "pocket_id",
        "pocket_size",
        "site_latitude",
        "site_longitude",
    )
