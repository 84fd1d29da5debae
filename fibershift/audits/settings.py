"""Checks for subscriber settings that are inconsistent or unsupported by the target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, min_by, octet_length

from fibershift.functions.addresses import ipv4_to_int, prefix_length
from fibershift.functions.columns import any_of, first_matching_label
from fibershift.functions.text import ascii_upper, fill_template, or_empty
from fibershift.loads.activations import (
    SSID_5G,
    count_terminals_per_user,
    with_target_settings,
)
from fibershift.loads.services import LAN_PREFIX_LENGTH
from fibershift.operators.filters import filter_not_null
from fibershift.operators.grouping import count_matches
from fibershift.operators.intervals import find_overlapping_pairs
from fibershift.operators.lookups import lookup_scalar
from fibershift.operators.skew import join_salted
from fibershift.plans.subscribers import (
    accounts,
    get_internet_subscribers,
    get_lan_settings,
    with_router_flag,
)
from fibershift.session import truncate_lineage
from fibershift.sources.inventory import Inventory

LAN_ADDRESSES = {
    "gateway": "local_ip",
    "mask": "subnetmask",
    "start": "dhcp_iprange_start",
    "end": "dhcp_iprange_end",
}
# IEEE 802.11 limits: an SSID of up to 32 bytes, and a key of 8 to 63 ASCII characters or 64 hex digits.
MAX_SSID_BYTES = 32
WPA_KEY_PATTERN = r"^(?:[ -~]{8,63}|[0-9A-Fa-f]{64})\z"


def lan_validation_status() -> Column:
    """Return the first failed LAN check, or ``OK``. Requires the string and numeric columns in ``LAN_ADDRESSES``."""
    gateway, mask, start, end = map(col, LAN_ADDRESSES)
    network = gateway.bitwiseAND(mask)
    error_conditions = {
        "INCOMPLETE": any_of(
            or_empty(string_col) == "" for string_col in LAN_ADDRESSES.values()
        ),
        "MALFORMED": any_of(col(numeric_col).isNull() for numeric_col in LAN_ADDRESSES),
        "BAD_MASK": prefix_length(mask).isNull(),
        "REVERSED": start > end,
        "OUTSIDE_SUBNET": (start.bitwiseAND(mask) != network)
        | (end.bitwiseAND(mask) != network),
        "GATEWAY_IN_RANGE": gateway.between(start, end),
        "NOT_24": prefix_length(mask) != LAN_PREFIX_LENGTH,
    }
    return first_matching_label(error_conditions, "OK")


def validate_lan_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each LAN configuration, including against the /24 prefix the load sends, and count its reservations."""
    inventory = Inventory(spark, data_dir)
    reservations_df = inventory["reservation_onu"]
    lan_usage_df = count_matches(
        get_lan_settings(inventory),
        reservations_df,
        "id_lan_configuration_onu",
        "reservations",
    )
    return lan_usage_df.withColumns(
        {
            numeric_col: ipv4_to_int(string_col)
            for numeric_col, string_col in LAN_ADDRESSES.items()
        }
    ).select(
        col("id_lan_configuration_onu").alias("id"),
        lan_validation_status().alias("verdict"),
        prefix_length("mask").alias("prefix_length"),
        "reservations",
    )


def find_forwarding_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of forwarding rules for the same terminal and protocol whose external port ranges overlap."""
    rules_df = Inventory(spark, data_dir)["forwarding_configuration"].select(
        "id",
        "id_reservation_onu",
        "target_ip",
        ascii_upper("protocol").alias("protocol"),
        col("external_port_from").alias("low"),
        coalesce("external_port_to", "external_port_from").alias("high"),
    )
    return find_overlapping_pairs(
        rules_df.filter("low <= high"), ["id_reservation_onu", "protocol"]
    ).selectExpr(
        "least(a.id, b.id) AS rule_a",
        "greatest(a.id, b.id) AS rule_b",
        "a.id_reservation_onu",
        "greatest(a.low, b.low) AS overlap_from",
        "least(a.high, b.high) AS overlap_to",
        "a.target_ip <=> b.target_ip AS same_target",
    )


def find_service_mode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per plan, the terminals that would switch between router and bridge mode.

    A plan's service mode is taken from its first subscriber.
    """
    inventory = Inventory(spark, data_dir)
    grouped_by_plan = with_router_flag(
        inventory, get_internet_subscribers(inventory)
    ).groupBy("plan")
    return grouped_by_plan.agg(
        F.min("id_reservation_onu").alias("deciding_reservation"),
        min_by("is_router", "id_reservation_onu").alias("as_router"),
        count_if("is_router").alias("routers"),
        count_if(~col("is_router")).alias("bridges"),
    ).selectExpr(
        "plan",
        "deciding_reservation",
        "if(as_router, 'ROUTER', 'BRIDGE') AS service_mode",
        "routers",
        "bridges",
        "if(as_router, bridges, routers) AS flipped",
        "flipped / (routers + bridges) AS flipped_share",
    )


def lookup_single_account(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Look up each reservation's PPPoE username if exactly one account matches.

    With ``strict``, multiple matches fail the job.
    """
    inventory = Inventory(spark, data_dir)
    reservations_df = inventory["reservation_onu"].select(
        "id_reservation_onu", "id_usuarios"
    )
    with_account_df = lookup_scalar(
        reservations_df,
        accounts(inventory),
        "id_usuarios",
        "pppoe_user",
        strict,
        "accounts",
    )
    result_df = with_account_df.selectExpr(
        "id_reservation_onu",
        "accounts",
        "accounts > 0 AS has_account",
        "CASE accounts WHEN 0 THEN 'NONE' WHEN 1 THEN 'ONE' ELSE 'SEVERAL' END AS verdict",
        "pppoe_user AS username",
    )
    # Materialize eagerly in strict mode, so that downstream filters or column pruning cannot skip the check.
    return truncate_lineage(result_df) if strict else result_df


def validate_wifi_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routers with an invalid SSID or Wi-Fi key, whose activation the target would reject.

    Bridges are excluded because they send no Wi-Fi settings, as are reservations without a user, which are never
    activated.
    """
    wifi_key = or_empty("wifi_password")
    error_conditions = {
        "NO_SSID": or_empty("wifi_ssid") == "",
        "SSID_TOO_LONG": octet_length(fill_template(SSID_5G)) > MAX_SSID_BYTES,
        "NO_KEY": wifi_key == "",
        "BAD_KEY": ~wifi_key.rlike(WPA_KEY_PATTERN),
    }
    inventory = Inventory(spark, data_dir)
    invalid_df = filter_not_null(
        inventory["reservation_onu"].withColumn(
            "problem", first_matching_label(error_conditions)
        ),
        "problem",
    )
    with_user_df = join_salted(
        invalid_df, inventory["usuarios"], "id_usuarios", "left_semi"
    )
    routers_df = with_target_settings(inventory, with_user_df).filter("is_router")
    return routers_df.select("id_reservation_onu", "wifi_ssid", "problem")


def find_shared_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PPPoE usernames shared by multiple users, including late accounts. Returns one row per username and user.

    ``clash`` flags users whose routers would log each other out. Bridges send no login, so they never conflict.
    """
    inventory = Inventory(spark, data_dir)
    accounts_df = (
        inventory["reservation_pppoe"]
        .unionByName(inventory["late_pppoe"])
        .filter("username <> ''")
    )
    account_counts_df = accounts_df.groupBy(
        "username", col("id_usuario").alias("id_usuarios")
    ).agg(count("*").alias("accounts"))
    existing_users_df = join_salted(
        account_counts_df, inventory["usuarios"], "id_usuarios", "left_semi"
    )
    router_counts_df = join_salted(
        existing_users_df,
        count_terminals_per_user(inventory).select("id_usuarios", "routers"),
        "id_usuarios",
    )
    logins_df = truncate_lineage(router_counts_df.fillna({"routers": 0}))
    has_router = col("routers") > 0
    username_stats_df = logins_df.groupBy("username").agg(
        count("*").alias("users"), count_if(has_router).alias("routing")
    )
    shared_logins_df = join_salted(
        logins_df, username_stats_df.filter("users > 1"), "username", "inner"
    )
    has_conflict = (has_router & (col("routing") > 1)).alias("clash")
    return shared_logins_df.select(
        "username", "id_usuarios", "accounts", "users", "routers", has_conflict
    )
