"""Migration progress metrics and the missing catalog entries that block the migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, rank, try_divide

from fibershift.functions.documents import derive_telephony
from fibershift.operators.grouping import flag_has_match, subtotals, union_all
from fibershift.operators.skew import join_salted
from fibershift.plans.plant import PATH_TO_NAP, trace_paths
from fibershift.plans.subscribers import (
    get_internet_bridges,
    onu_models,
    with_package_name,
)
from fibershift.plans.target import get_project_ctos, get_project_onus
from fibershift.sources.inventory import Inventory

PROGRESS_LEVELS = {
    "CITY_OLT": ("id_ciudad", "id_olt"),
    "CITY": ("id_ciudad",),
    "OLT": ("id_olt",),
    "ALL": (),
}
# Maps each requirement category to its target lookup table and column.
CATALOGS = {
    "MODEL": ("target_onu_types", "model"),
    "OLT": ("target_olts", "ip_address"),
    "PACKAGE": ("target_packages", "name"),
    "VLAN": ("target_vlans", "vid"),
}


def migration_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reservations at each funnel stage (has a NAP, CTO loaded, ONU loaded) by city, OLT, both and overall."""
    inventory = Inventory(spark, data_dir)
    df = trace_paths(inventory, inventory["reservation_onu"], PATH_TO_NAP)
    df = join_salted(
        df, inventory["usuarios"].select("id_usuarios", "id_ciudad"), "id_usuarios"
    )
    df = flag_has_match(
        df,
        get_project_ctos(inventory).selectExpr("name AS nap_code"),
        "nap_code",
        "has_cto",
    )
    df = flag_has_match(
        df, get_project_onus(inventory).selectExpr("name AS mac"), "mac", "has_onu"
    )
    measures = {
        "reservations": count("*"),
        "with_nap": count("has_nap"),
        "cto_loaded": count_if("has_cto"),
        "onu_loaded": count_if(col("has_cto") & col("has_onu")),
    }
    totals = subtotals(df, PROGRESS_LEVELS, measures)
    return totals.withColumn("done_share", try_divide("onu_loaded", "reservations"))


def count_catalog_requirements(inventory: Inventory) -> DataFrame:
    """Count the ``reservations`` that require each ``category`` and ``value``, pre-aggregating before any join."""
    reservations = derive_telephony(inventory["reservation_onu"])
    grouped = reservations.groupBy(
        "id_onu_type", "id_onu_profile", "id_olt", "has_telephony"
    )
    counts = grouped.agg(count("*").alias("reservations"))
    enriched = join_salted(
        with_package_name(inventory, counts), onu_models(inventory), "id_onu_type"
    )
    profile_vlans = (
        get_internet_bridges(inventory).select("id_onu_profile", "vlan").distinct()
    )
    requirements = [
        enriched.selectExpr(
            "stack(3, 'MODEL', model, 'OLT', olt_ip, 'PACKAGE', package_name) AS (category, value)",
            "reservations",
        ),
        counts.join(profile_vlans, "id_onu_profile").selectExpr(
            "'VLAN' AS category", "string(vlan) AS value", "reservations"
        ),
    ]
    by_entry = (
        union_all(requirements).filter("value IS NOT NULL").groupBy("category", "value")
    )
    return by_entry.agg(F.sum("reservations").alias("reservations"))


def rank_missing_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models, OLTs, packages and VLANs missing from the target by the number of reservations requiring each."""
    inventory = Inventory(spark, data_dir)
    target_entries = union_all(
        inventory[table].selectExpr(
            f"'{category}' AS category", f"string({column}) AS value"
        )
        for category, (table, column) in CATALOGS.items()
    )
    missing = count_catalog_requirements(inventory).join(
        target_entries, ["category", "value"], "left_anti"
    )
    # Each window partition is bounded by the size of its catalog, so no skew handling is needed.
    return missing.withColumn(
        "priority",
        rank().over(Window.partitionBy("category").orderBy(desc("reservations"))),
    )
