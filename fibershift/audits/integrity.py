"""Referential integrity checks for the source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from fibershift.operators.grouping import union_all
from fibershift.operators.skew import join_salted
from fibershift.plans.plant import (
    LINK_COLUMNS,
    PATH_TO_NAP,
    PATH_TO_SPLITTER,
    is_unwired,
    trace_paths,
)
from fibershift.sources.inventory import Inventory
from fibershift.sources.schemas import SOURCE_TABLES
from fibershift.storage import resolve_output_folder, publish_version

# Each entry is (child table, child column, parent table).
FOREIGN_KEYS = (
    ("reservation_onu", "id_usuarios", "usuarios"),
    ("reservation_onu", "id_cross_port", "cross_port"),
    ("reservation_onu", "id_onu_type", "onu_type"),
    ("reservation_onu", "id_onu_profile", "onu_profile"),
    ("reservation_onu", "id_olt", "olt"),
    ("reservation_onu", "id_lan_configuration_onu", "lan_configuration_onu"),
    ("cross_port", "id_splitter_salidas", "splitter_salidas"),
    ("cross_port", "id_troncales_nap", "troncales_nap"),
    ("troncales_nap", "id_nap_salidas", "nap_salidas"),
    ("troncales_nap", "id_armarios", "armarios"),
    ("nap_salidas", "id_nap", "nap"),
    ("splitter_salidas", "id_splitter", "splitter"),
    ("splitter", "id_armario", "armarios"),
    ("usuarios", "id_ciudad", "ciudades"),
    ("reservation_pppoe", "id_usuario", "usuarios"),
    ("dmz_configuration", "id_reservation_onu", "reservation_onu"),
    ("forwarding_configuration", "id_reservation_onu", "reservation_onu"),
)


def _collect_foreign_key_values(inventory: Inventory) -> DataFrame:
    """Unpivot foreign keys into rows of ``id``, ``key_no`` and ``value`` (null if unset), scanning each table once."""
    stack_args_by_table: dict[str, list[str]] = {}
    for key_no, (table, column, _) in enumerate(FOREIGN_KEYS):
        value_expr = (
            f"if({column} > 0, {column}, NULL)" if column == "id_cross_port" else column
        )
        stack_args_by_table.setdefault(table, []).append(f"{key_no}, {value_expr}")
    return union_all(
        inventory[table].selectExpr(
            f"{SOURCE_TABLES[table].key} AS id",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (key_no, value)",
        )
        for table, stack_args in stack_args_by_table.items()
    )


def _collect_parent_ids(inventory: Inventory) -> DataFrame:
    return union_all(
        inventory[parent].selectExpr(
            f"{key_no} AS key_no", f"{SOURCE_TABLES[parent].key} AS value"
        )
        for key_no, (_, _, parent) in enumerate(FOREIGN_KEYS)
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count unset and orphaned values for each foreign key, and write the orphaned rows to ``orphans``."""
    inventory = Inventory(spark, data_dir)
    out_folder = resolve_output_folder(spark, out_dir)
    values_sql = ", ".join(
        f"({key_no}, '{table}', '{column}')"
        for key_no, (table, column, _) in enumerate(FOREIGN_KEYS)
    )
    key_names_df = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS names(key_no, child_table, child_column)"
    )
    child_keys_df = _collect_foreign_key_values(inventory)
    # Union and aggregate child and parent keys, so hot keys with millions of rows are pre-aggregated before the shuffle.
    all_keys_df = child_keys_df.unionByName(
        _collect_parent_ids(inventory), allowMissingColumns=True
    )
    value_counts_df = all_keys_df.groupBy("key_no", "value").agg(
        count("id").alias("rows"), expr("any(id IS NULL) AS found")
    )
    key_counts_df = value_counts_df.groupBy(
        "key_no", expr("if(found, NULL, value) AS value")
    ).agg(F.sum("rows").alias("rows"), expr("sum(if(value IS NULL, rows, 0)) AS unset"))
    published_counts_df = publish_version(key_counts_df, out_folder / "key_tallies")
    orphans_df = join_salted(
        child_keys_df, published_counts_df, ["key_no", "value"], "left_semi"
    ).join(key_names_df, "key_no")
    publish_version(
        orphans_df.select("child_table", "child_column", "id", "value"),
        out_folder / "orphans",
    )
    return (
        key_names_df.join(published_counts_df, "key_no", "left")
        .groupBy("child_table", "child_column")
        .agg(
            expr("coalesce(sum(rows), 0) AS child_rows"),
            expr("coalesce(sum(unset), 0) AS unset"),
            expr("sum(if(value IS NULL, 0, rows)) AS orphans"),
            count("value").alias("missing_parents"),
            F.min("value").alias("lowest_missing"),
        )
    )


def _first_missing_link(join_path: Sequence[str]) -> Column:
    """Return the ``table`` and ``id`` of the first failed lookup on a join path, or null if the path is complete."""
    missing_links = (
        when(
            col(f"has_{table}").isNull(),
            expr(f"named_struct('table', '{table}', 'id', {LINK_COLUMNS[table][0]})"),
        )
        for table in ("cross_port", *join_path)
    )
    return coalesce(*missing_links)


def trace_broken_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations that do not resolve to both a NAP and a splitter, with the first missing link on each path."""
    inventory = Inventory(spark, data_dir)
    paths_df = trace_paths(
        inventory,
        inventory["reservation_onu"].select(
            "id_reservation_onu", "id_cross_port", "mac"
        ),
    )
    missing_nap_link = _first_missing_link(PATH_TO_NAP)
    missing_splitter_link = _first_missing_link(PATH_TO_SPLITTER)
    return paths_df.filter("has_nap IS NULL OR has_splitter IS NULL").select(
        "id_reservation_onu",
        "mac",
        is_unwired().alias("unwired"),
        missing_nap_link["table"].alias("nap_break"),
        missing_nap_link["id"].alias("nap_missing_id"),
        missing_splitter_link["table"].alias("splitter_break"),
        missing_splitter_link["id"].alias("splitter_missing_id"),
    )
