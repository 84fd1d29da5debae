"""Checks for errors in the outside plant records that the loads would propagate to the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, min_by

from fibershift.functions.columns import any_of, first_matching_label
from fibershift.functions.geo import (
    COORDINATE_COLUMNS,
    is_at_origin,
    distance_m,
    is_valid_coordinate,
    parse_valid_coordinates,
)
from fibershift.functions.numbers import is_plain_decimal, parse_leading_number
from fibershift.functions.text import or_empty
from fibershift.operators.filters import filter_not_null
from fibershift.operators.grouping import count_matches, flag_has_match, union_all
from fibershift.operators.ordering import number_rows
from fibershift.operators.skew import join_salted
from fibershift.plans.plant import (
    DEFAULT_OUTLETS,
    PATH_TO_OUTLET,
    get_cabinets,
    get_complete_paths,
    get_feeds,
    deduplicate_naps,
    get_requested_ports,
)
from fibershift.session import truncate_lineage
from fibershift.sources.inventory import Inventory
from fibershift.sources.schemas import SOURCE_TABLES

OUTLIER_FACTOR = 5


def audit_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NAPs and terminals with missing or invalid coordinates, along with the values the load would use."""
    inventory = Inventory(spark, data_dir)
    coordinates_df = union_all(
        inventory[table].selectExpr(
            f"'{table}' AS source_table",
            f"{SOURCE_TABLES[table].key} AS id",
            *COORDINATE_COLUMNS,
        )
        for table in ("nap", "reservation_onu")
    )
    latitude, longitude = (col(axis).try_cast("double") for axis in COORDINATE_COLUMNS)
    error_conditions = {
        "MISSING": any_of(or_empty(axis) == "" for axis in COORDINATE_COLUMNS),
        "DECIMAL_COMMA": any_of(col(axis).contains(",") for axis in COORDINATE_COLUMNS),
        "NOT_PLAIN": any_of(~is_plain_decimal(axis) for axis in COORDINATE_COLUMNS),
        "OUT_OF_RANGE": ~is_valid_coordinate(latitude, longitude),
        "ZERO": is_at_origin(latitude, longitude),
    }
    labeled_df = coordinates_df.select(
        "source_table",
        "id",
        first_matching_label(error_conditions).alias("problem"),
        *(
            parse_leading_number(axis).alias(f"loaded_{axis}")
            for axis in COORDINATE_COLUMNS
        ),
    )
    return filter_not_null(labeled_df, "problem")


def _with_surviving_nap(inventory: Inventory) -> DataFrame:
    """Join each NAP to the NAP that survives deduplication for its code."""
    surviving_naps_df = deduplicate_naps(inventory).selectExpr(
        "codigo",
        "id_nap AS kept_id_nap",
        "latitude AS kept_latitude",
        "longitude AS kept_longitude",
    )
    return join_salted(
        inventory["nap"], surviving_naps_df, "codigo", "inner", null_safe=True
    )


def find_shadowed_naps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NAPs dropped because an older NAP has the same code, and count the affected subscribers and cabinets."""
    inventory = Inventory(spark, data_dir)
    dropped_naps_df = truncate_lineage(
        _with_surviving_nap(inventory)
        .filter("id_nap <> kept_id_nap")
        .drop("comentario")
    )
    feeds_df = get_feeds(inventory)
    dropped_nap_feeds_df = join_salted(
        feeds_df, dropped_naps_df.select("id_nap", "kept_id_nap"), "id_nap", "inner"
    )
    lost_feeds_df = join_salted(
        dropped_nap_feeds_df,
        feeds_df.toDF("kept_id_nap", "id_armarios"),
        ["kept_id_nap", "id_armarios"],
        "left_anti",
    )
    paths_df = get_complete_paths(
        inventory, inventory["reservation_onu"].select("id_cross_port"), PATH_TO_OUTLET
    )
    counts_df = count_matches(
        count_matches(dropped_naps_df, paths_df, "id_nap", "reservations"),
        lost_feeds_df,
        "id_nap",
        "lost_cabinets",
    )
    return counts_df.selectExpr(
        "id_nap",
        "codigo",
        "kept_id_nap",
        "reservations",
        "lost_cabinets",
        "latitude <=> kept_latitude AND longitude <=> kept_longitude AS same_position",
    )


def find_outlet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations that map to the same target port, ranked by id within each port."""
    port_key = ["nap_code", "splitter_code", "nap_outlet"]
    requested_ports_df = truncate_lineage(
        get_requested_ports(Inventory(spark, data_dir))
        .dropna(subset=port_key)
        .drop("port_number")
    )
    port_stats_df = requested_ports_df.groupBy(*port_key).agg(
        count("*").alias("claimants"),
        F.min("id_reservation_onu").alias("first_reservation"),
        min_by("mac", "id_reservation_onu").alias("first_mac"),
    )
    conflicts_df = join_salted(
        requested_ports_df, port_stats_df.filter("claimants > 1"), port_key, "inner"
    )
    return number_rows(
        conflicts_df, "id_reservation_onu", "first_reservation", "claim_no"
    ).selectExpr(
        "id_reservation_onu",
        "nap_code",
        "splitter_code",
        "nap_outlet AS salida",
        "claimants",
        "claim_no",
        "first_reservation",
        "coalesce(mac = first_mac, false) AS same_mac",
    )


def find_unreachable_splitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations whose fibre cannot be connected because their CTO's document will lack their splitter."""
    inventory = Inventory(spark, data_dir)
    paths_df = get_complete_paths(
        inventory,
        inventory["reservation_onu"].select("id_reservation_onu", "id_cross_port"),
    )
    reservations_df = paths_df.selectExpr(
        "id_reservation_onu", "id_nap", "id_splitter", "id_armario AS id_armarios"
    )
    nap_to_cto_df = _with_surviving_nap(inventory).selectExpr(
        "id_nap", "kept_id_nap AS cto_nap"
    )
    reservations_df = join_salted(reservations_df, nap_to_cto_df, "id_nap", "inner")
    feeds_df = get_feeds(inventory)
    reservations_df = flag_has_match(
        reservations_df, get_cabinets(inventory), "id_armarios", "has_cabinet"
    )
    reservations_df = flag_has_match(
        reservations_df,
        feeds_df.toDF("cto_nap", "id_armarios"),
        ["cto_nap", "id_armarios"],
        "feeds_cto",
    )
    reservations_df = flag_has_match(
        reservations_df.filter("NOT (has_cabinet AND feeds_cto)"),
        feeds_df,
        ["id_nap", "id_armarios"],
        "feeds_own",
    )
    reasons = {"NO_CABINET": ~col("has_cabinet"), "SHADOWED_NAP": col("feeds_own")}
    return reservations_df.select(
        "id_reservation_onu",
        "id_nap",
        "cto_nap",
        "id_splitter",
        col("id_armarios").alias("id_armario"),
        first_matching_label(reasons, "OTHER_CABINET").alias("reason"),
    )


def fiber_drop_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each terminal's distance to its NAP, flagging over five times the NAP's median as a likely data error."""
    inventory = Inventory(spark, data_dir)
    terminals_df = parse_valid_coordinates(inventory["reservation_onu"]).select(
        "id_reservation_onu", "id_cross_port", "point"
    )
    naps_df = parse_valid_coordinates(inventory["nap"], "box").select("id_nap", "box")
    fiber_drops_df = join_salted(
        get_complete_paths(inventory, terminals_df, PATH_TO_OUTLET),
        naps_df,
        "id_nap",
        "inner",
    )
    lengths_df = fiber_drops_df.select(
        "id_reservation_onu", "id_nap", distance_m("point", "box").alias("length_m")
    )
    # Derive the median from row numbers; Spark's built-in median would buffer all of a NAP's lengths in memory.
    ranked_df = number_rows(
        lengths_df, ["length_m", "id_reservation_onu"], "id_nap", size_as="drops"
    )
    median_rows_df = ranked_df.filter("2 * row_no BETWEEN drops AND drops + 2")
    medians_df = median_rows_df.groupBy("id_nap").agg(
        avg("length_m").alias("nap_median_m")
    )
    is_outlier = col("length_m") > OUTLIER_FACTOR * col("nap_median_m")
    return join_salted(
        ranked_df.select(*lengths_df.columns), medians_df, "id_nap"
    ).withColumn("suspect", is_outlier)


def find_undersized_splitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find splitters with too few recorded outlets for their subscribers, along with the required outlet count."""
    inventory = Inventory(spark, data_dir)
    paths_df = get_complete_paths(
        inventory,
        inventory["reservation_onu"].select("id_reservation_onu", "id_cross_port"),
    )
    outlet_count = coalesce("salidas", lit(DEFAULT_OUTLETS))
    out_of_range_df = paths_df.filter(col("nap_outlet") > outlet_count)
    return out_of_range_df.groupBy(
        "id_splitter", "splitter_code", outlet_count.alias("outlets")
    ).agg(count("*").alias("stranded"), F.max("nap_outlet").alias("outlets_needed"))
