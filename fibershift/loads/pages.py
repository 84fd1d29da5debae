"""Deterministic pagination for sending or checking a load in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibershift.loads import activations
from fibershift.operators.grouping import count_matches
from fibershift.operators.ordering import Page, number_rows, page_rows, page_snapshot
from fibershift.operators.skew import join_salted
from fibershift.plans.subscribers import build_client_rows, with_user_accounts
from fibershift.plans.target import get_project_onus
from fibershift.sources.inventory import Inventory


def page_client_rows(
    spark: SparkSession, data_dir: str, limit: int = 100, offset: int = 0
) -> DataFrame:
    """Return one page of (user, reservation) pairs. A user's rows may span pages."""
    inventory = Inventory(spark, data_dir)
    sort_columns = ["id_usuarios", "id_reservation_onu"]
    client_rows = build_client_rows(
        inventory, inventory["usuarios"].select("id_usuarios", "n_cliente")
    )
    return page_rows(client_rows, sort_columns, limit, offset).select(
        "row_no", *sort_columns, "n_cliente", "mac"
    )


def page_target_onus(
    spark: SparkSession, data_dir: str, limit: int = 100, offset: int = 0
) -> DataFrame:
    """Return one page of the working project's ONUs, each with the number of reservations matching its MAC."""
    inventory = Inventory(spark, data_dir)
    onus = page_snapshot(
        get_project_onus(inventory).select("pos", "id", "name"), limit, offset
    )
    matching_reservations = join_salted(
        inventory["reservation_onu"].selectExpr("mac AS name"),
        onus,
        "name",
        "left_semi",
    )
    return count_matches(onus, matching_reservations, "name", "reservations").select(
        "row_no", "pos", "id", "name", "reservations"
    )


def fourth_client_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows 301 to 400 of ``page_client_rows``, a fixed page for spot checks between runs."""
    return page_client_rows(spark, data_dir, offset=300)


def third_onu_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows 201 to 300 of ``page_target_onus``, a fixed page for spot checks between snapshots."""
    return page_target_onus(spark, data_dir, offset=200)


def assign_load_pages(
    spark: SparkSession, data_dir: str, page_size: int = Page.limit
) -> DataFrame:
    """Assign each activation to a page. To send a page, run the load with its ``page_offset`` and this page size."""
    if page_size < 1:
        raise ValueError("A page holds at least one row.")
    inventory = Inventory(spark, data_dir)
    keys = with_user_accounts(inventory, inventory["reservation_onu"]).select(
        *activations.ACTIVATION_KEY
    )
    return number_rows(keys, activations.ACTIVATION_KEY, size_as="total").selectExpr(
        *activations.ACTIVATION_KEY,
        "row_no",
        f"(row_no - 1) DIV {page_size:d} AS page_no",
        f"page_no * {page_size:d} AS page_offset",
        f"CAST(least(total - page_offset, {page_size:d}) AS int) AS page_rows",
    )
