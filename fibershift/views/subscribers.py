"""Views of the intermediate steps that transform subscriber data into services, activations and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fibershift.functions.columns import fill_defaults
from fibershift.functions.documents import derive_telephony
from fibershift.functions.geo import COORDINATE_COLUMNS
from fibershift.functions.jsontext import flatten_nested_json
from fibershift.functions.numbers import coerce_numeric
from fibershift.functions.text import (
    classify_by_rules,
    clean_names,
    add_label_lenient,
    add_label_strict,
)
from fibershift.loads.activations import (
    build_router_login_template,
    with_onu_description,
)
from fibershift.loads.services import LAN_ADDRESSES
from fibershift.loads.vlans import DEFAULT_SERVICE_TYPE, SERVICE_RULES
from fibershift.operators.filters import filter_compare, filter_not_null
from fibershift.operators.grouping import flag_has_match, last_per_key
from fibershift.operators.joins import (
    join_inner_chain,
    join_left_chain,
    join_left_conditional,
    join_required,
)
from fibershift.operators.projections import project_document, project_optional_block
from fibershift.plans.subscribers import (
    INTERNET_HOST,
    accounts,
    get_lan_settings,
    get_olts,
    plans,
    with_package_name,
)
from fibershift.reports.layouts import (
    LAN_LABEL,
    USER_LABEL,
    concat_forwarding_rules,
    get_users_with_city,
    with_profile_model,
)
from fibershift.sources.inventory import Inventory


def user_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's city."""
    return get_users_with_city(Inventory(spark, data_dir)).select("id_usuarios", "city")


def user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's label in the fibre report, or null if any part of the label is null."""
    labelled_df = add_label_strict(
        Inventory(spark, data_dir)["usuarios"], "user_label", USER_LABEL
    )
    return labelled_df.select("id_usuarios", "user_label")


def onu_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's name formatted as the ONU description for the target system."""
    return with_onu_description(Inventory(spark, data_dir)["usuarios"]).select(
        "id_usuarios", "onu_description"
    )


def contact_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's contact details as a JSON document."""
    template = {
        "contract": col("n_cliente"),
        "name": {"given": col("nombre"), "family": col("apellido")},
        "contacts": [
            {"type": "EMAIL", "value": col("email")},
            {"type": "PHONE", "value": col("telefono")},
        ],
    }
    cards_df = project_document(
        Inventory(spark, data_dir)["usuarios"], template, "card"
    )
    return flatten_nested_json(cards_df.select("id_usuarios", "card"), "card")


def connected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each user has an ONU reservation and will therefore be activated."""
    inventory = Inventory(spark, data_dir)
    users_df = inventory["usuarios"].select("id_usuarios")
    return flag_has_match(
        users_df, inventory["reservation_onu"], "id_usuarios", "has_terminal"
    )


def router_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the router login block as JSON for each account with routing enabled."""
    logins_df = project_optional_block(
        accounts(Inventory(spark, data_dir)),
        "router",
        col("enable") == 1,
        build_router_login_template(),
    )
    return flatten_nested_json(logins_df.select("pppoe_id", "router"), "router")


def wired_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations that reference a cross port."""
    wired_df = filter_compare(
        Inventory(spark, data_dir)["reservation_onu"], "id_cross_port", ">", 0
    )
    return wired_df.select("id_reservation_onu", "id_cross_port")


def recorded_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations with a non-null MAC, the join key for matching them to ONUs."""
    return filter_not_null(Inventory(spark, data_dir)["reservation_onu"], "mac").select(
        "id_reservation_onu", "mac"
    )


def newest_mac_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reservation for each MAC."""
    return last_per_key(recorded_macs(spark, data_dir), "mac", "id_reservation_onu")


def terminal_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reservation's coordinates as parsed by the ONU load."""
    parsed_df = coerce_numeric(
        Inventory(spark, data_dir)["reservation_onu"], COORDINATE_COLUMNS
    )
    return parsed_df.select("id_reservation_onu", *COORDINATE_COLUMNS)


def telephone_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the telephone line, if any, used to activate each reservation."""
    telephony_df = derive_telephony(Inventory(spark, data_dir)["reservation_onu"])
    return telephony_df.select(
        "id_reservation_onu", "has_telephony", "tel_number", "tel_password"
    )


def package_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reservation's source plan and the target package it maps to."""
    inventory = Inventory(spark, data_dir)
    mapped_df = with_package_name(
        inventory, derive_telephony(inventory["reservation_onu"])
    )
    return mapped_df.select("id_reservation_onu", "plan", "package_name")


def profile_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ONU model associated with each reservation's profile."""
    inventory = Inventory(spark, data_dir)
    return with_profile_model(inventory, inventory["reservation_onu"]).select(
        "id_reservation_onu", "model"
    )


def reservation_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reservation's plan, OLT and gateway address, with nulls where unmatched."""
    inventory = Inventory(spark, data_dir)
    join_steps = [
        (plans(inventory), "id_onu_profile"),
        (get_olts(inventory), "id_olt"),
        (get_lan_settings(inventory), "id_lan_configuration_onu"),
    ]
    joined_df = join_left_chain(inventory["reservation_onu"], join_steps)
    return joined_df.select("id_reservation_onu", "plan", "olt_ip", "local_ip")


def reservation_bandwidths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each reservation to the bandwidth of every internet bridge in its profile."""
    inventory = Inventory(spark, data_dir)
    is_internet = col("host") == INTERNET_HOST
    joined_df = join_left_conditional(
        inventory["reservation_onu"], inventory["bridge"], "id_onu_profile", is_internet
    )
    return joined_df.selectExpr(
        "id_reservation_onu", "id AS bridge_id", "bw_up", "bw_down"
    )


def _join_reservation_vlans(inventory: Inventory, vlans_df: DataFrame) -> DataFrame:
    vlan_tags_df = inventory["bridge"].select("id_onu_profile", "vlan").distinct()
    profile_vlans_df = join_inner_chain(
        vlan_tags_df, [(vlans_df.withColumnRenamed("id", "id_lan2lan"), "vlan")]
    )
    return join_inner_chain(
        inventory["reservation_onu"], [(profile_vlans_df, "id_onu_profile")]
    )


def subscriber_vlan_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned target name of each VLAN used by a reservation."""
    inventory = Inventory(spark, data_dir)
    joined_df = _join_reservation_vlans(
        inventory, clean_names(inventory["vlan"], "nombre")
    )
    return joined_df.selectExpr("id_reservation_onu", "id_lan2lan", "nombre AS name")


def subscriber_vlan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service types of each reservation's VLANs, classified by VLAN name."""
    inventory = Inventory(spark, data_dir)
    classified_df = classify_by_rules(
        inventory["vlan"], "nombre", SERVICE_RULES, DEFAULT_SERVICE_TYPE, "service_type"
    )
    return _join_reservation_vlans(inventory, classified_df).select(
        "id_reservation_onu", "id_lan2lan", "service_type"
    )


def effective_lans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LAN configuration with the router service defaults applied."""
    return fill_defaults(
        Inventory(spark, data_dir)["lan_configuration_onu"],
        dict(LAN_ADDRESSES.values()),
    )


def lan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LAN configuration formatted for the subscriber report."""
    return add_label_lenient(
        Inventory(spark, data_dir)["lan_configuration_onu"], "lan", LAN_LABEL
    ).select("id", "lan")


def dmz_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DMZ hosts that ONUs expose to the internet."""
    inventory = Inventory(spark, data_dir)
    joined_df = join_required(
        inventory["reservation_onu"],
        inventory["dmz_configuration"],
        "id_reservation_onu",
        "ipaddr",
    )
    return joined_df.selectExpr("id AS dmz_id", "id_reservation_onu", "mac", "ipaddr")


def forwarding_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reservation's port forwarding rules formatted for the subscriber report."""
    return concat_forwarding_rules(Inventory(spark, data_dir))
