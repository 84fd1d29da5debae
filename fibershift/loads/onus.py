"""Load subscribers' optical network units (ONUs). An ONU is loaded only after its CTO exists in the target."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, from_json

from fibershift.functions.clock import add_run_timestamp
from fibershift.functions.columns import fill_defaults, first_matching_label
from fibershift.functions.geo import COORDINATE_COLUMNS
from fibershift.functions.numbers import coerce_numeric
from fibershift.functions.text import or_empty
from fibershift.loads.loader import LoadSpec, Loader, build_outbox, run_load
from fibershift.operators.grouping import dedup_by_key, flag_has_match
from fibershift.operators.joins import join_cross_system, join_left_chain
from fibershift.operators.ordering import paginate
from fibershift.operators.skew import join_salted
from fibershift.plans.calls import (
    deduplicate_calls,
    is_accepted,
    agg_latest_call,
    posts,
)
from fibershift.plans.plant import PATH_TO_NAP, get_complete_paths
from fibershift.plans.subscribers import onu_models
from fibershift.plans.target import (
    get_first_cto_per_code,
    get_project_ctos,
    get_project_onus,
)
from fibershift.run import Run
from fibershift.sinks.delivery import (
    PAYLOAD_COLUMNS,
    ReplyTable,
    build_payloads,
    outcome,
    sink_rest,
)
from fibershift.sinks.rehearsal import accept_canonical_macs, build_dry_run_transport
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import ONUS
from fibershift.storage import resolve_output_folder

COLUMNS = (
    "cto_pos",
    "id_reservation_onu",
    "name",
    "mac_address",
    "address",
    "latitude",
    "longitude",
    "type_id",
    "created_date",
)
RESUME_COLUMNS = ("mac", "id_reservation_onu", "attempts", "last_status", "action")

# Constant fields of the ONU document.
ONU_CONSTANTS = {
    "id": None,
    "connectorType": None,
    "lastModifiedDate": None,
    "gponSerialNumber": "",
    "managementState": "UNMANAGED",
    "administrativeState": "ACTIVE",
    "operationalState": "ACTIVE",
    "description": "",
    "note": "",
    "referencePoint": "",
    "contractId": "",
    "georeferenced": True,
}


def enrich_onus(inventory: Inventory, reservations: DataFrame) -> DataFrame:
    """Add the user's ``address``, the target's ``type_id``, ``name`` and ``mac_address``, and cast coordinates to numbers."""
    addresses = inventory["usuarios"].selectExpr("id_usuarios", "direccion AS address")
    joined = join_left_chain(
        reservations,
        [(onu_models(inventory), "id_onu_type"), (addresses, "id_usuarios")],
    )
    return coerce_numeric(joined, COORDINATE_COLUMNS).withColumns(
        {"name": or_empty("mac"), "mac_address": col("mac")}
    )


def build_onu_payloads(onus: DataFrame, run_time: datetime) -> DataFrame:
    """Build ONU payloads keyed by CTO id and reservation. CTO position is not used as it changes between snapshots."""
    fields = {
        "name": col("name"),
        "macAddress": col("mac_address"),
        "address": col("address"),
        "latitude": col("latitude"),
        "longitude": col("longitude"),
        "type": col("type_id"),
        "createdDate": col("created_date"),
    }
    return build_payloads(
        add_run_timestamp(onus, run_time),
        ONU_CONSTANTS | fields,
        ["cto_id", "id_reservation_onu"],
        "name",
    )


def extract_reservation_id() -> Column:
    """Extract the reservation id from an ONU document's ``doc_key``."""
    return from_json("doc_key", "id_reservation_onu bigint")["id_reservation_onu"]


def onu_outbox(inventory: Inventory, run: Run) -> DataFrame:
    """Build one document per CTO record and connected reservation. Pagination applies to CTOs, not ONUs."""
    ctos = get_project_ctos(inventory).selectExpr(
        "pos AS cto_pos", "id AS cto_id", "name AS cto_name"
    )
    complete_paths = get_complete_paths(
        inventory, inventory["reservation_onu"], PATH_TO_NAP
    )
    cto_reservations = join_cross_system(
        paginate(ctos, "cto_pos", run.page), complete_paths, {"cto_name": "nap_code"}
    )
    payloads = build_onu_payloads(enrich_onus(inventory, cto_reservations), run.time)
    return build_outbox(payloads, COLUMNS, {"UNKNOWN_MODEL": col("type_id").isNull()})


ONU_LOAD = LoadSpec(ONUS, onu_outbox)


def migrate_onus(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Load the ONUs connected to each CTO in the working project. ONUs whose model is not in the target are held."""
    return run_load(spark, data_dir, run, ONU_LOAD).filter("ready").select(*COLUMNS)


def resume_outbox(inventory: Inventory, run: Run) -> DataFrame:
    """Build one row per eligible MAC, with its call history and an action based on the call log and the snapshot."""
    complete_paths = get_complete_paths(
        inventory, inventory["reservation_onu"].filter("mac <> ''"), PATH_TO_NAP
    )
    with_cto = join_salted(
        complete_paths, get_first_cto_per_code(inventory), "nap_code", "inner"
    )
    eligible_onus = dedup_by_key(
        enrich_onus(inventory, with_cto).filter("type_id IS NOT NULL"),
        "mac",
        "id_reservation_onu",
    )
    calls = deduplicate_calls(
        posts(inventory["api_log"], ONUS), "ref", "sent_at", "status"
    )
    history = calls.groupBy(col("ref").alias("mac")).agg(
        count("*").alias("attempts"),
        agg_latest_call("status")["status"].alias("last_status"),
        bool_or(is_accepted()).alias("accepted"),
    )
    with_history = fill_defaults(
        join_salted(eligible_onus, history, "mac"), {"attempts": 0}
    )
    with_presence = flag_has_match(
        with_history,
        get_project_onus(inventory).selectExpr("name AS mac"),
        "mac",
        "present",
    )
    hold_conditions = {"ACCEPTED": col("accepted"), "PRESENT": col("present")}
    with_action = with_presence.withColumn(
        "action",
        first_matching_label(hold_conditions | {"RETRY": col("attempts") > 0}, "SEND"),
    )
    return build_outbox(
        build_onu_payloads(with_action, run.time), RESUME_COLUMNS, hold_conditions
    )


def resume_onu_load(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Resume an ONU load when only its call log remains, posting MACs that are neither accepted nor in the target.

    Returns the action for each MAC, as determined before this run posted anything.
    """
    (outbox,) = Loader(Inventory(spark, data_dir), run, "_resumed").execute(
        LoadSpec(ONUS, resume_outbox)
    )
    return outbox.select(*RESUME_COLUMNS)


def post_documents(
    spark: SparkSession, data_dir: str, run: Run = Run(), project_id: int | None = None
) -> DataFrame:
    """Register every ONU by MAC only, whether or not it is connected, and return the latest reply for each.

    The default dry-run transport rejects malformed MACs, so a dry run lists the ONUs that need correcting.
    """
    output_folder = resolve_output_folder(spark, run.out_dir)
    template = {"id": None, "name": or_empty("mac"), "macAddress": col("mac")}
    payloads = build_payloads(
        Inventory(spark, data_dir)["reservation_onu"],
        template,
        "id_reservation_onu",
        "mac",
    )
    outbox = (output_folder / "outbox" / "registrations" / run.label).store(
        payloads.select(*PAYLOAD_COLUMNS)
    )
    replies = ReplyTable(output_folder, "registrations", run.label)
    sink_rest(
        outbox,
        ONUS.path(project_id),
        run.transport or build_dry_run_transport(accept_canonical_macs),
        replies,
    )
    return replies.final().select(
        extract_reservation_id().alias("id_reservation_onu"),
        from_json("request", "name string")["name"].alias("name"),
        "status",
        outcome().alias("outcome"),
        "error",
    )
