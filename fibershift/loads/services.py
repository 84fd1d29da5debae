"""Load internet services, one per plan in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    parse_json,
    to_variant_object,
    when,
)

from fibershift.loads.loader import LoadSpec, build_outbox, run_load
from fibershift.operators.grouping import dedup_by_key
from fibershift.operators.lookups import lookup_first_match
from fibershift.operators.projections import project_optional_block
from fibershift.operators.skew import join_salted
from fibershift.plans.subscribers import (
    get_internet_subscribers,
    get_lan_settings,
    with_router_flag,
)
from fibershift.run import Run
from fibershift.sinks.delivery import build_payloads
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import SERVICES

COLUMNS = (
    "name",
    "id_reservation_onu",
    "vlan_id",
    "max_upstream",
    "max_downstream",
    "bridge_enabled",
    "lan_ip",
    "dhcp_start",
    "dhcp_end",
)

# Router LAN addresses: output column -> (source column, default value).
LAN_ADDRESSES = {
    "lan_ip": ("local_ip", "192.168.1.1"),
    "dhcp_start": ("dhcp_iprange_start", "192.168.1.2"),
    "dhcp_end": ("dhcp_iprange_end", "192.168.1.254"),
}
# Fixed settings shared by all router services.
LAN_PREFIX_LENGTH = 24
LAN_CONSTANTS = {
    "networkPrefixSize": LAN_PREFIX_LENGTH,
    "dhcpEnabled": True,
    "leasedTime": 86400,
    "dnsProxyEnabled": True,
}
WAN_CONSTANTS = {
    "wanType": "PPPOE",
    "addressProtocolCombination": "IPv4_AND_IPv6",
    "dnsProxyAddressProtocol": "DISABLED",
    "dnsList": [],
}
WIFI = {
    "wifi2G": {
        "wifiIndex": 1,
        "wifiRegion": "UNITED_STATES",
        "wifiMode": "B_G_N",
        "wifiChannel": "AUTO",
        "wifiChannelWidth": "_20",
        "wifiSecurityType": "WPA_WPA2_PSK",
        "wpaVersion": "AUTO",
        "wpaEncryption": "AES",
    },
    "wifi5G": {
        "wifiIndex": 2,
        "wifiRegion": "ARGENTINA",
        "wifiMode": "AC",
        "wifiChannel": "AUTO",
        "wifiChannelWidth": "_80",
        "wifiSecurityType": "WPA_WPA2_PSK",
        "wpaVersion": "AUTO",
        "wpaEncryption": "AES_TKIP",
    },
}


def build_service_rows(inventory: Inventory) -> DataFrame:
    """Build one row per plan from its first subscriber's settings. The ``router`` struct is null in bridge mode."""
    first_subscribers = with_router_flag(
        inventory,
        dedup_by_key(get_internet_subscribers(inventory), "plan", "id_reservation_onu"),
    )
    vlans = inventory["target_vlans"].selectExpr("pos", "vid AS vlan", "id AS vlan_id")
    with_lan = join_salted(
        first_subscribers, get_lan_settings(inventory), "id_lan_configuration_onu"
    )
    joined = lookup_first_match(with_lan, vlans, "vlan")
    is_router = col("is_router")
    addresses = {
        name: when(is_router, coalesce(column, lit(default)))
        for name, (column, default) in LAN_ADDRESSES.items()
    }
    rows = joined.withColumns(
        {"bridge_enabled": ~is_router, **addresses}
    ).withColumnsRenamed(
        {"plan": "name", "bw_up": "max_upstream", "bw_down": "max_downstream"}
    )
    lan = {
        "lanIpAddress": col("lan_ip"),
        "dhcpServerStart": col("dhcp_start"),
        "dhcpServerEnd": col("dhcp_end"),
    }
    return project_optional_block(
        rows,
        "router",
        is_router,
        {"lan": lan | LAN_CONSTANTS, "wan": WAN_CONSTANTS, "wifi": WIFI},
    )


def service_outbox(inventory: Inventory, run: Run) -> DataFrame:
    """Build one payload per plan, marked as not ready if the plan's VLAN tag is missing from the target."""
    # The target expects bandwidths as strings, and an empty array for routerService in bridge mode.
    template = {
        "name": col("name"),
        "vlanId": col("vlan_id"),
        "maxUpstream": col("max_upstream").cast("string"),
        "maxDownstream": col("max_downstream").cast("string"),
        "ports": [1, 2, 3, 4],
        "bridgeService": {"enabled": col("bridge_enabled")},
        "routerService": coalesce(to_variant_object("router"), parse_json(lit("[]"))),
    }
    payloads = build_payloads(build_service_rows(inventory), template, "name", "name")
    return build_outbox(payloads, COLUMNS, {"UNKNOWN_VLAN": col("vlan_id").isNull()})


SERVICE_LOAD = LoadSpec(SERVICES, service_outbox)


def migrate_internet_services(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Load one service per plan in its first subscriber's mode (router or bridge). Unknown VLANs block delivery."""
    return run_load(spark, data_dir, run, SERVICE_LOAD).select(*COLUMNS, "ready")
