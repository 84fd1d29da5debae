"""Load activations: each subscriber's package, OLT, router, Wi-Fi and telephony settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from fibershift.functions.columns import first_matching_label
from fibershift.functions.documents import derive_telephony
from fibershift.functions.text import fill_template, add_label_lenient, truncate_text
from fibershift.loads.loader import LoadSpec, build_outbox, run_load
from fibershift.operators.lookups import lookup_first_match
from fibershift.operators.ordering import paginate
from fibershift.operators.projections import project_optional_block
from fibershift.plans.subscribers import with_package_name, with_user_accounts
from fibershift.run import Run
from fibershift.sinks.delivery import build_payloads
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import ACTIVATIONS, WIFI_RADIO_API_SCHEMA

ACTIVATION_KEY = ("id_reservation_onu", "pppoe_id")
DOCUMENT_KEY = ("id_reservation_onu", "login", "login_no")
COLUMNS = (
    *ACTIVATION_KEY,
    "contract",
    "olt_id",
    "onu_description",
    "package_name",
    "service_package_id",
    "is_router",
    "pppoe_user",
    "pppoe_password",
    "ssid_2g",
    "ssid_5g",
    "wifi_password",
    "tel_number",
    "tel_password",
)
# Maximum description length supported by the target.
DESCRIPTION_LENGTH = 30
SSID_5G = "{wifi_ssid}_5G"


def target_packages(inventory: Inventory) -> DataFrame:
    """Return the target's packages joined with their service's bridge mode and radio settings."""
    packages = inventory["target_packages"].selectExpr(
        "pos", "name AS package_name", "id AS service_package_id", "internet_service_id"
    )
    services = inventory["target_services"].selectExpr(
        "pos",
        "id AS internet_service_id",
        "true AS has_service",
        "bridge_service.enabled AS is_bridge",
        "router_service.wifi AS radios",
    )
    return lookup_first_match(packages, services, "internet_service_id")


def with_onu_description(users: DataFrame) -> DataFrame:
    """Add ``onu_description``: the user's full name, truncated to ``DESCRIPTION_LENGTH``."""
    with_full_name = add_label_lenient(users, "onu_description", "{nombre} {apellido}")
    return truncate_text(with_full_name, "onu_description", DESCRIPTION_LENGTH)


def with_target_olt(inventory: Inventory, df: DataFrame) -> DataFrame:
    """Add ``olt_id`` from the first target OLT whose IP address matches ``olt_ip``."""
    olts = inventory["target_olts"].selectExpr(
        "pos", "ip_address AS olt_ip", "id AS olt_id"
    )
    return lookup_first_match(df, olts, "olt_ip")


def build_router_login_template() -> dict[str, object]:
    """Return the payload template for a router's PPPoE credentials."""
    return {
        "authentication": "AUTO",
        "password": col("pppoe_password"),
        "username": col("pppoe_user"),
    }


def with_target_settings(inventory: Inventory, reservations: DataFrame) -> DataFrame:
    """Add the reservation-level settings: telephony, package, OLT and ``is_router`` (derived from the service)."""
    rows = with_package_name(inventory, derive_telephony(reservations))
    rows = with_target_olt(
        inventory, lookup_first_match(rows, target_packages(inventory), "package_name")
    )
    return rows.withColumn("is_router", ~col("is_bridge").eqNullSafe(True))


def get_activation_hold_conditions() -> dict[str, Column]:
    """Return the conditions that put an activation on hold, keyed by hold reason."""
    return {
        "UNKNOWN_OLT": col("olt_id").isNull(),
        "UNKNOWN_PACKAGE": col("service_package_id").isNull(),
        "UNKNOWN_SERVICE": col("has_service").isNull(),
    }


def count_terminals_per_user(inventory: Inventory) -> DataFrame:
    """Count each user's ``terminals`` in the load, and how many of them are ``routers`` or ``held``."""
    reservations = inventory["reservation_onu"].filter(
        lit(inventory.project_id is not None)
    )
    by_user = with_target_settings(inventory, reservations).groupBy("id_usuarios")
    return by_user.agg(
        count("*").alias("terminals"),
        count_if("is_router").alias("routers"),
        count(first_matching_label(get_activation_hold_conditions())).alias("held"),
    )


def build_activation_rows(inventory: Inventory, run: Run) -> DataFrame:
    """Build one row per activation. PPPoE credentials and Wi-Fi settings are null for bridges."""
    subscribers = paginate(
        with_user_accounts(inventory, inventory["reservation_onu"]),
        ACTIVATION_KEY,
        run.page,
    )
    rows = with_onu_description(with_target_settings(inventory, subscribers))
    router_columns = {
        "pppoe_user": col("pppoe_user"),
        "pppoe_password": col("pppoe_password"),
        "ssid_2g": col("wifi_ssid"),
        "ssid_5g": fill_template(SSID_5G),
        "wifi_password": col("wifi_password"),
    }
    settings = {
        name: when(col("is_router"), value) for name, value in router_columns.items()
    }
    return rows.withColumns({"contract": col("n_cliente"), **settings})


def activation_outbox(inventory: Inventory, run: Run) -> DataFrame:
    """Build one document per activation, holding those whose OLT, package or service is missing from the target."""
    wifi_template = {
        "ssid2G": col("ssid_2g"),
        "password2G": col("wifi_password"),
        "ssid5G": col("ssid_5g"),
        "password5G": col("wifi_password"),
        "wifiParameters2G": col("radios.wifi2g").cast(WIFI_RADIO_API_SCHEMA),
        "wifiParameters5G": col("radios.wifi5g").cast(WIFI_RADIO_API_SCHEMA),
    }
    rows = build_activation_rows(inventory, run)
    for name, block in {
        "router": build_router_login_template(),
        "wifi": wifi_template,
    }.items():
        rows = project_optional_block(rows, name, col("is_router"), block)
    template = {
        "contract": col("contract"),
        "oltId": col("olt_id"),
        "onuDescription": col("onu_description"),
        "osNumber": None,
        "router": col("router"),
        "wifi": col("wifi"),
        "servicePackageId": col("service_package_id"),
        "telephonies": col("telephonies"),
    }
    return build_outbox(
        build_payloads(rows, template, DOCUMENT_KEY, "contract"),
        COLUMNS,
        get_activation_hold_conditions(),
    )


ACTIVATION_LOAD = LoadSpec(ACTIVATIONS, activation_outbox)


def migrate_activations(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Activate each terminal once per account of its user, holding those with a missing OLT, package or service."""
    return run_load(spark, data_dir, run, ACTIVATION_LOAD).select(*COLUMNS, "ready")
