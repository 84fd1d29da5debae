"""Row builders and header mappings for the four standard reports.

Headers are spelled exactly as the downstream spreadsheets expect, including their mistakes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fibershift.functions.columns import fill_defaults
from fibershift.functions.jsontext import flatten_nested_json
from fibershift.functions.text import add_label_lenient, add_label_strict
from fibershift.operators.filters import filter_compare, filter_not_null
from fibershift.operators.grouping import concat_children
from fibershift.operators.joins import join_left_chain, join_via_lookup
from fibershift.operators.lookups import lookup_scalar, lookup_two_hop
from fibershift.operators.projections import project_rename
from fibershift.operators.skew import join_salted
from fibershift.plans.plant import get_cabinets, build_join_step, trace_paths
from fibershift.plans.subscribers import (
    build_client_rows,
    get_lan_settings,
    with_plan_and_olt,
    with_user_accounts,
)
from fibershift.plans.target import get_project_onus
from fibershift.sources.inventory import Inventory

# Format templates for the reports' label columns.
USER_LABEL = (
    "NOME:{nombre} | APELIDO:{apellido} | ENDERECO:{direccion} | CLIENTE:{n_cliente}"
)
LAN_LABEL = "IP: {local_ip} - MASK: {subnetmask} - START: {dhcp_iprange_start} - END: {dhcp_iprange_end}"
RULE_LABEL = (
    "IP {target_ip} - MASK {target_netmask} - FROM {external_port_from}:{external_port_to}"
    " - TO {internal_port_from}:{internal_port_to} - PROTOCOL {protocol}"
)
RULE_TERMINATOR = " | "

# Output header -> source column, for each report.
CLIENT_HEADERS = {
    "nome": "nombre",
    "sobrenome": "apellido",
    "email": "email",
    "numero_telefone": "telefono",
    "cidade": "city",
    "pais": "direccion",
    "status": "blank",
}
PATH_HEADERS = {
    "usuario": "user_label",
    "nap": "nap_code",
    "saida_nap": "nap_outlet",
    "splitter": "splitter_code",
    "splitter_portas": "salidas",
    "troncal_nap_spliter": "codigo_troncal_nap",
    "saida_splitter": "splitter_outlet",
    "troncal_nap": "trunk_code",
    "onu_mac": "mac",
}
SUBSCRIBER_HEADERS = {
    "Id Onu": "id_reservation_onu",
    "Modelo de ONU": "model",
    "MAC": "mac",
    "IP": "olt_ip",
    "OLT": "olt_name",
    "Slot": "cardpon",
    "Port": "portpon",
    "Nome": "nombre",
    "Sobrenome": "apellido",
    "Endereço": "direccion",
    "Saída NAP": "saida_nap",
    "Armário": "armario",
    "Nr. Cliente": "n_cliente",
    "Perfil": "perfil",
    "PPPoE_User": "pppoe_user",
    "PPPoE_Psswd": "pppoe_password",
    "WIFI_SSID": "wifi_ssid",
    "WIFI_PSSWD": "wifi_password",
    "DMZ_IP": "dmz_ip",
    "Fowarding": "forwarding",
    "Lan": "lan",
    "Tel_user1": "tel_number1",
    "Tel_Passwd1": "tel_pwd1",
    "Tel_user2": "tel_number2",
    "Tel_Passwd2": "tel_pwd2",
}
ONU_FIELDS = ("id", "name", "latitude", "longitude", "ports", "sensors")

CLIENT_KEY = ("id_usuarios", "id_reservation_onu")
SUBSCRIBER_KEY = ("id_reservation_onu", "pppoe_id", "dmz_id")


@dataclass(frozen=True)
class ReportSpec:
    """A report definition: its ``rows`` builder, pagination ``key`` and header-to-column mapping."""

    name: str
    rows: Callable[[Inventory], DataFrame]
    key: Sequence[str]
    headers: Mapping[str, str]
    needs_project: bool = False


def _build_identity_mapping(names: Sequence[str] | Mapping[str, str]) -> dict[str, str]:
    return {name: name for name in names}


def get_users_with_city(inventory: Inventory) -> DataFrame:
    """Return all users with their ``city`` name added."""
    cities = inventory["ciudades"].selectExpr("id AS id_ciudad", "nombre AS city")
    return lookup_scalar(inventory["usuarios"], cities, "id_ciudad", "city")


def contact_rows(inventory: Inventory) -> DataFrame:
    """Return user contact details, one row per reservation."""
    df = build_client_rows(inventory, get_users_with_city(inventory)).selectExpr(
        "*", "'' AS blank"
    )
    return project_rename(df, _build_identity_mapping(CLIENT_KEY) | CLIENT_HEADERS)


def fiber_path_rows(inventory: Inventory) -> DataFrame:
    """Return each reservation's user and fiber path. Path columns are null from the first missing link onward."""
    labels = add_label_strict(inventory["usuarios"], "user_label", USER_LABEL).select(
        "id_usuarios", "user_label"
    )
    reservations = inventory["reservation_onu"].select(
        "id_reservation_onu", "id_usuarios", "id_cross_port", "mac"
    )
    df = join_salted(trace_paths(inventory, reservations), labels, "id_usuarios")
    return project_rename(
        df, _build_identity_mapping(["id_reservation_onu"]) | PATH_HEADERS
    )


def concat_forwarding_rules(inventory: Inventory) -> DataFrame:
    """Concatenate each reservation's forwarding rules into one string, ordered by rule id."""
    rules = filter_not_null(inventory["forwarding_configuration"], "id_reservation_onu")
    labeled_rules = add_label_lenient(rules, "forwarding", RULE_LABEL)
    return concat_children(
        labeled_rules, "id_reservation_onu", "forwarding", "id", RULE_TERMINATOR
    )


def with_profile_model(inventory: Inventory, reservations: DataFrame) -> DataFrame:
    """Add the ONU ``model`` of the reservation's profile, which may differ from the installed model."""
    profiles = inventory["onu_profile"].selectExpr(
        "id AS id_onu_profile", "id_onu_profile_type"
    )
    models = inventory["onu_type"].selectExpr(
        "id AS id_onu_profile_type", "name AS model"
    )
    return lookup_two_hop(
        reservations,
        profiles,
        models,
        ("id_onu_profile", "id_onu_profile_type"),
        "model",
    )


def with_trunk_endpoints(inventory: Inventory, reservations: DataFrame) -> DataFrame:
    """Add the trunk endpoints of wired reservations: the NAP outlet (``saida_nap``) and cabinet (``armario``)."""
    trunks, join_key = build_join_step(inventory, "troncales_nap")
    joined = join_left_chain(
        trunks,
        [
            build_join_step(inventory, "nap_salidas"),
            (get_cabinets(inventory), "id_armarios"),
        ],
    )
    endpoints = joined.selectExpr(
        join_key, "nap_outlet AS saida_nap", "descripcion AS armario"
    )
    cross_ports = filter_compare(inventory["cross_port"], "id_cross_port", ">", 0)
    return join_via_lookup(
        reservations, cross_ports, endpoints, ("id_cross_port", join_key)
    )


def subscriber_rows(inventory: Inventory) -> DataFrame:
    """Return one row per combination of reservation, user account and DMZ row, for reservations whose user exists.

    Each join widens the rows, so long string columns are added last. The DMZ and rule joins share one shuffle.
    """
    join_key = "id_reservation_onu"
    dmz = inventory["dmz_configuration"].selectExpr(
        "id AS dmz_id", join_key, "ipaddr AS dmz_ip"
    )
    df = with_trunk_endpoints(inventory, inventory["reservation_onu"])
    df = join_salted(df, get_lan_settings(inventory), "id_lan_configuration_onu")
    df = with_user_accounts(
        inventory,
        df.join(concat_forwarding_rules(inventory), join_key, "left").join(
            dmz, join_key, "left"
        ),
    )
    df = with_plan_and_olt(inventory, with_profile_model(inventory, df))
    df = fill_defaults(
        add_label_lenient(df, "lan", LAN_LABEL), {"forwarding": ""}
    ).withColumnRenamed("plan", "perfil")
    return df.select(
        *_build_identity_mapping([*SUBSCRIBER_KEY, *SUBSCRIBER_HEADERS.values()])
    )


def target_onu_rows(inventory: Inventory) -> DataFrame:
    """Return the working project's ONU records, with their arrays serialized as JSON strings."""
    return flatten_nested_json(
        get_project_onus(inventory), ["ports", "sensors"]
    ).select("pos", *ONU_FIELDS)


CLIENTS = ReportSpec(
    "export_clients", contact_rows, CLIENT_KEY, _build_identity_mapping(CLIENT_HEADERS)
)
SUBSCRIBERS = ReportSpec(
    "export_subscribers", subscriber_rows, SUBSCRIBER_KEY, SUBSCRIBER_HEADERS
)
FIBER_PATHS = ReportSpec(
    "export_fiber_paths",
    fiber_path_rows,
    ["id_reservation_onu"],
    _build_identity_mapping(PATH_HEADERS),
)
TARGET_ONUS = ReportSpec(
    "export_target_onus",
    target_onu_rows,
    ["pos"],
    _build_identity_mapping(ONU_FIELDS),
    needs_project=True,
)
