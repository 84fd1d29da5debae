"""Subscriber DataFrames (accounts, plans and equipment), with key columns aliased to the reservations' join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number

from fibershift.operators.filters import filter_compare, filter_not_null
from fibershift.operators.grouping import dedup_by_key
from fibershift.operators.joins import join_left_chain, join_required
from fibershift.operators.lookups import lookup_first_match, remap_values
from fibershift.operators.skew import join_children, join_salted
from fibershift.sources.inventory import Inventory

INTERNET_HOST = "ppp"


def accounts(inventory: Inventory) -> DataFrame:
    """Return the PPPoE accounts. Each belongs to a user, not to an individual terminal."""
    return inventory["reservation_pppoe"].selectExpr(
        "id AS pppoe_id",
        "id_usuario AS id_usuarios",
        "enable",
        "username AS pppoe_user",
        "password AS pppoe_password",
    )


def plans(inventory: Inventory) -> DataFrame:
    """Return the ONU profiles, using the profile name as the commercial plan."""
    return inventory["onu_profile"].selectExpr("id AS id_onu_profile", "name AS plan")


def get_olts(inventory: Inventory) -> DataFrame:
    """Return the OLTs without their credentials."""
    return inventory["olt"].selectExpr(
        "id AS id_olt", "name AS olt_name", "ip AS olt_ip"
    )


def get_lan_settings(inventory: Inventory) -> DataFrame:
    """Return the LAN configurations. Multiple reservations may share one."""
    return inventory["lan_configuration_onu"].withColumnRenamed(
        "id", "id_lan_configuration_onu"
    )


def get_internet_bridges(inventory: Inventory) -> DataFrame:
    """Return the bridge rows that carry a profile's internet traffic."""
    return filter_compare(inventory["bridge"], "host", "=", INTERNET_HOST).drop("host")


def onu_models(inventory: Inventory) -> DataFrame:
    """Return the source ONU models with ``type_id``, the id of the first target model with the same name, if any."""
    source_models = inventory["onu_type"].selectExpr(
        "id AS id_onu_type", "name AS model"
    )
    target_models = inventory["target_onu_types"].selectExpr(
        "pos", "model", "id AS type_id"
    )
    return lookup_first_match(source_models, target_models, "model")


def build_client_rows(inventory: Inventory, users: DataFrame) -> DataFrame:
    """Left join users to their reservations, keeping one row for each user who has none."""
    reservations = inventory["reservation_onu"].select(
        "id_reservation_onu", "id_usuarios", "mac"
    )
    return join_children(users, reservations, "id_usuarios", "id_reservation_onu")


def with_user_accounts(inventory: Inventory, reservations: DataFrame) -> DataFrame:
    """Return one row per reservation and user account (one row if there is no account), dropping unknown users.

    ``login`` and ``login_no`` identify a user's accounts by username. Accounts have no id in the source, so
    ``pppoe_id`` changes every time the source is re-ingested.
    """
    login_window = Window.partitionBy("id_usuarios", "pppoe_user").orderBy("pppoe_id")
    logins = accounts(inventory).withColumns(
        {"login": col("pppoe_user"), "login_no": row_number().over(login_window)}
    )
    users = join_children(inventory["usuarios"], logins, "id_usuarios", "pppoe_id")
    return join_required(reservations, users, "id_usuarios", "id_usuarios")


def with_plan_and_olt(inventory: Inventory, reservations: DataFrame) -> DataFrame:
    """Add ``plan``, ``olt_name`` and ``olt_ip``, which are null when the lookup table has no match."""
    return join_left_chain(
        reservations,
        [(plans(inventory), "id_onu_profile"), (get_olts(inventory), "id_olt")],
    )


def with_package_name(inventory: Inventory, reservations: DataFrame) -> DataFrame:
    """Add the plan and OLT columns, then look up the package name by plan, OLT and ``has_telephony``."""
    enriched = with_plan_and_olt(inventory, reservations)
    return remap_values(
        enriched, inventory["plan_mapping"], ["plan", "olt_ip"], "has_telephony"
    )


def get_internet_subscribers(inventory: Inventory) -> DataFrame:
    """Return one row per reservation whose profile has a VLAN-tagged internet bridge, with the first such bridge and the plan."""
    bridges = dedup_by_key(
        filter_not_null(get_internet_bridges(inventory), "vlan"), "id_onu_profile", "id"
    ).drop("id")
    bridges_with_plan = join_salted(bridges, plans(inventory), "id_onu_profile")
    reservations = inventory["reservation_onu"].select(
        "id_reservation_onu",
        "id_usuarios",
        "id_onu_profile",
        "id_lan_configuration_onu",
    )
    return join_required(reservations, bridges_with_plan, "id_onu_profile", "vlan")


def with_router_flag(inventory: Inventory, reservations: DataFrame) -> DataFrame:
    """Add ``is_router``, true if the user's first account is enabled. Otherwise the terminal is a bridge."""
    first_accounts = (
        accounts(inventory)
        .groupBy("id_usuarios")
        .agg(min_by("enable", "pppoe_id").alias("enable"))
    )
    joined = join_salted(reservations, first_accounts, "id_usuarios")
    return joined.withColumn("is_router", col("enable").eqNullSafe(1)).drop("enable")
