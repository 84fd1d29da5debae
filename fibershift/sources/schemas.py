"""Schemas for all tables that the jobs read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A table's columns, key first. ``stacked_in`` names a shared wide table that may store its rows under one ``kind``."""

    columns: Mapping[str, str]
    stacked_in: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


def _make_table_schema(stacked_in: str | None = None, /, **columns: str) -> TableSchema:
    return TableSchema(columns, stacked_in)


LONG = "bigint"
INT = "int"
DOUBLE = "double"
TEXT = "string"
TIME = "timestamp"
PORTS_SCHEMA = "array<struct<id:bigint,name:string>>"
SPLITTERS_SCHEMA = f"array<struct<name:string,ports:{PORTS_SCHEMA}>>"
WIFI_RADIO_SCHEMA = (
    "struct<wifi_index:int,wifi_region:string,wifi_mode:string,wifi_channel:string,wifi_channel_width:string,"
    "wifi_security_type:string,wpa_version:string,wpa_encryption:string>"
)
DETAILS = "source_details"
CATALOG = "catalog_rows"
NODES = "target_nodes"

SOURCE_TABLES = {
    "usuarios": _make_table_schema(
        id_usuarios=LONG,
        nombre=TEXT,
        apellido=TEXT,
        n_cliente=TEXT,
        email=TEXT,
        direccion=TEXT,
        telefono=TEXT,
        id_ciudad=LONG,
    ),
    "reservation_onu": _make_table_schema(
        id_reservation_onu=LONG,
        id_usuarios=LONG,
        id_cross_port=LONG,
        id_onu_type=LONG,
        id_onu_profile=LONG,
        id_olt=LONG,
        id_lan_configuration_onu=LONG,
        mac=TEXT,
        latitude=TEXT,
        longitude=TEXT,
        cardpon=INT,
        portpon=INT,
        wifi_ssid=TEXT,
        wifi_password=TEXT,
        tel_number1=TEXT,
        tel_number2=TEXT,
        tel_pwd1=TEXT,
        tel_pwd2=TEXT,
    ),
    "cross_port": _make_table_schema(
        id_cross_port=LONG, id_splitter_salidas=LONG, id_troncales_nap=LONG
    ),
    "splitter_salidas": _make_table_schema(
        id_splitter_salidas=LONG, id_splitter=LONG, salida=INT
    ),
    "splitter": _make_table_schema(
        id_splitter=LONG,
        codigo=TEXT,
        salidas=INT,
        id_armario=LONG,
        codigo_troncal_nap=TEXT,
    ),
    "troncales_nap": _make_table_schema(
        id_troncales_nap=LONG, id_nap_salidas=LONG, id_armarios=LONG, codigo=TEXT
    ),
    "nap_salidas": _make_table_schema(id_nap_salidas=LONG, id_nap=LONG, salida=INT),
    "nap": _make_table_schema(
        id_nap=LONG, codigo=TEXT, latitude=TEXT, longitude=TEXT, comentario=TEXT
    ),
    "armarios": _make_table_schema(DETAILS, id=LONG, descripcion=TEXT),
    "reservation_pppoe": _make_table_schema(
        DETAILS, id=LONG, id_usuario=LONG, enable=INT, username=TEXT, password=TEXT
    ),
    "lan_configuration_onu": _make_table_schema(
        DETAILS,
        id=LONG,
        local_ip=TEXT,
        subnetmask=TEXT,
        dhcp_iprange_start=TEXT,
        dhcp_iprange_end=TEXT,
    ),
    "dmz_configuration": _make_table_schema(
        DETAILS, id=LONG, id_reservation_onu=LONG, ipaddr=TEXT
    ),
    "forwarding_configuration": _make_table_schema(
        DETAILS,
        id=LONG,
        id_reservation_onu=LONG,
        target_ip=TEXT,
        target_netmask=TEXT,
        external_port_from=INT,
        external_port_to=INT,
        internal_port_from=INT,
        internal_port_to=INT,
        protocol=TEXT,
    ),
    "ciudades": _make_table_schema(CATALOG, id=LONG, nombre=TEXT),
    "olt": _make_table_schema(
        CATALOG,
        id=LONG,
        name=TEXT,
        ip=TEXT,
        username=TEXT,
        password=TEXT,
        enable_password=TEXT,
        comunidad_read=TEXT,
        comunidad_write=TEXT,
        latitude=TEXT,
        longitude=TEXT,
    ),
    "vlan": _make_table_schema(CATALOG, id=LONG, nombre=TEXT, vlan=INT),
    "olt_vlan": _make_table_schema(CATALOG, id=LONG, id_lan2lan=LONG, id_olt=LONG),
    "onu_type": _make_table_schema(CATALOG, id=LONG, name=TEXT),
    "onu_profile": _make_table_schema(
        CATALOG, id=LONG, name=TEXT, id_onu_profile_type=LONG
    ),
    "bridge": _make_table_schema(
        CATALOG,
        id=LONG,
        id_onu_profile=LONG,
        host=TEXT,
        vlan=INT,
        bw_up=LONG,
        bw_down=LONG,
    ),
}

# Snapshots of the target's collections; ``pos`` is the order in which the records were received.
TARGET_TABLES = {
    "target_projects": _make_table_schema(CATALOG, pos=LONG, id=LONG, name=TEXT),
    "target_olts": _make_table_schema(CATALOG, pos=LONG, id=LONG, ip_address=TEXT),
    "target_onu_types": _make_table_schema(
        CATALOG, pos=LONG, id=LONG, model=TEXT, connector_type=INT
    ),
    "target_vlans": _make_table_schema(
        CATALOG, pos=LONG, id=LONG, vid=INT, service_type=TEXT
    ),
    "target_services": _make_table_schema(
        CATALOG,
        pos=LONG,
        id=LONG,
        name=TEXT,
        bridge_service="struct<enabled:boolean>",
        router_service=f"struct<wifi:struct<wifi2g:{WIFI_RADIO_SCHEMA},wifi5g:{WIFI_RADIO_SCHEMA}>>",
    ),
    "target_packages": _make_table_schema(
        CATALOG, pos=LONG, id=LONG, name=TEXT, internet_service_id=LONG
    ),
    "target_ctos": _make_table_schema(
        NODES,
        pos=LONG,
        project_id=LONG,
        id=LONG,
        name=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        splitters=SPLITTERS_SCHEMA,
    ),
    "target_onus": _make_table_schema(
        NODES,
        pos=LONG,
        project_id=LONG,
        id=LONG,
        name=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        ports=PORTS_SCHEMA,
        sensors="array<string>",
    ),
    "target_fibers": _make_table_schema(
        pos=LONG, project_id=LONG, id=LONG, input_port_id=LONG, output_port_id=LONG
    ),
}

TABLES = {
    **SOURCE_TABLES,
    **TARGET_TABLES,
    "plan_mapping": _make_table_schema(
        CATALOG, pos=LONG, plan=TEXT, olt_ip=TEXT, package_n=TEXT, package_tel=TEXT
    ),
    "late_pppoe": _make_table_schema(**SOURCE_TABLES["reservation_pppoe"].columns),
    "api_log": _make_table_schema(
        call_id=LONG,
        run_id=LONG,
        sent_at=TIME,
        logged_at=TIME,
        method=TEXT,
        resource=TEXT,
        ref=TEXT,
        request=TEXT,
        status=INT,
        latency_ms=INT,
        body=TEXT,
    ),
}
