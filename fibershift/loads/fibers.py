"""Load fibers, which link each loaded ONU to the splitter port given by its path in the source plant."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from fibershift.functions.documents import build_link_arrays
from fibershift.functions.jsontext import render_json
from fibershift.loads.loader import LoadSpec, Loader, build_outbox, run_load
from fibershift.operators.filters import filter_in_list, filter_not_null
from fibershift.operators.ordering import paginate
from fibershift.operators.ports import join_nested_port
from fibershift.operators.projections import extract_nested_fields
from fibershift.operators.skew import join_children, join_salted
from fibershift.plans.calls import is_accepted, posts
from fibershift.plans.plant import get_exact_requested_ports, get_requested_ports
from fibershift.plans.target import get_first_cto_per_code, get_project_onus
from fibershift.run import Run
from fibershift.session import truncate_lineage, get_parallelism
from fibershift.sinks.delivery import build_payloads
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import FIBERS

# Matching an ONU takes four lookups: path, CTO, splitter and port. ``reach`` counts the successful ones.
STATUSES = (
    "NO_SOURCE_PATH",
    "CTO_NOT_FOUND",
    "SPLITTER_NOT_FOUND",
    "PORT_NOT_FOUND",
    "MATCHED",
)
COLUMNS = (
    "onu_pos",
    "onu_id",
    "input_port_id",
    "input_port_name",
    "input_count",
    "output_port_id",
    "output_port_name",
    "onu_latitude",
    "onu_longitude",
    "cto_latitude",
    "cto_longitude",
)
# Records with the same ONU id may differ in name and port. Position is excluded because it changes between snapshots.
DOCUMENT_KEY = ("onu_id", "mac", "output_port_id")

# Constant fields of the fiber document.
FIBER_CONSTANTS = {
    "id": None,
    "latitude": 0,
    "length": 0,
    "longitude": 0,
    "name": "fiber",
    "order": None,
    "segment": None,
    "status": "OK",
    "type": 1,
}


def status() -> Column:
    """Map ``reach`` to its status label. ``reach`` is null for an ONU without a path."""
    return get(lit(list(STATUSES)), coalesce("reach", lit(0)))


def select_onus_for_run(inventory: Inventory, run: Run) -> DataFrame:
    """Select the run's page of project ONUs, then filter it by the run's MAC list."""
    first_port = {"output_port_id": "ports.0.id", "output_port_name": "ports.0.name"}
    onus = extract_nested_fields(
        paginate(get_project_onus(inventory), "pos", run.page), first_port
    ).selectExpr(
        "pos AS onu_pos",
        "id AS onu_id",
        "name AS mac",
        *first_port,
        "coalesce(latitude, 0) AS onu_latitude",
        "coalesce(longitude, 0) AS onu_longitude",
    )
    return filter_in_list(onus, "mac", run.macs)


def search_splitter_ports(
    inventory: Inventory, onus: DataFrame, join_key: str = "mac"
) -> DataFrame:
    """Return one row per complete path and candidate splitter, with the matched ``port`` and the ``reach``.

    Only paths whose ``join_key`` appears in ``onus`` are included. When joining by MAC, any splitter with the
    requested code matches; when joining by reservation, only that reservation's splitter does.
    """
    requested_ports = (
        get_requested_ports(inventory)
        if join_key == "mac"
        else get_exact_requested_ports(inventory)
    )
    requested_ports = join_salted(
        requested_ports, onus.select(join_key).distinct(), join_key, "inner"
    )
    ctos = get_first_cto_per_code(inventory).filter("lists_splitters")
    with_cto = join_salted(requested_ports, ctos.drop("splitters"), "nap_code")
    with_port = join_nested_port(
        with_cto, ctos.select("nap_code", "splitters"), how="left"
    )
    lookup_columns = ("id_reservation_onu", "cto_id", "splitter_no", "port")
    return with_port.withColumn(
        "reach", sum(col(name).isNotNull().cast("int") for name in lookup_columns)
    ).drop("ports")


def build_fiber_rows(
    inventory: Inventory, onus: DataFrame, join_key: str = "mac"
) -> DataFrame:
    """Join each ONU to its port matches on ``join_key``, adding the match count, last match and all port names.

    Matches are aggregated per key first to avoid a many-to-many join between duplicate ONUs and reservations.
    """
    sort_key = struct("id_reservation_onu", "splitter_no")
    match = struct(sort_key.alias("place"), "port", "cto_latitude", "cto_longitude")
    has_port = col("port").isNotNull()
    port_names = sort_array(
        collect_list(when(has_port, struct(sort_key, "port.name")))
    )["name"]
    candidates_by_key = search_splitter_ports(inventory, onus, join_key).groupBy(
        join_key
    )
    input_ports = candidates_by_key.agg(
        F.max("reach").alias("reach"),
        F.max(when(has_port, match)).alias("last"),
        count("port").alias("input_count"),
        port_names.alias("input_port_names"),
    )
    last_match_fields = {
        "input_port_id": "last.port.id",
        "input_port_name": "last.port.name",
        "cto_latitude": "last.cto_latitude",
        "cto_longitude": "last.cto_longitude",
    }
    return extract_nested_fields(
        join_salted(onus, input_ports, join_key), last_match_fields
    ).withColumn("status", status())


def build_fiber_documents(fibers: DataFrame) -> DataFrame:
    """Build the outbox from ``build_fiber_rows`` output. Unmatched ONUs are held, with their status as the reason."""
    fields = {
        "input": col("input_port_id"),
        "output": col("output_port_id"),
        "ports": col("ports"),
        "wayPoints": col("way_points"),
    }
    # Repartition to avoid skew: the join puts ONUs sharing a MAC in one task, and each document lists all of that MAC's ports.
    repartitioned = fibers.repartition(get_parallelism(fibers.sparkSession), "onu_pos")
    payloads = build_payloads(
        build_link_arrays(repartitioned), FIBER_CONSTANTS | fields, DOCUMENT_KEY, "mac"
    )
    hold_conditions = {reason: col("status") == reason for reason in STATUSES[:-1]}
    return build_outbox(payloads, [*COLUMNS, "mac"], hold_conditions)


def fiber_outbox(inventory: Inventory, run: Run) -> DataFrame:
    """Build one fiber per ONU from all reservations whose MAC equals the ONU's name."""
    return build_fiber_documents(
        build_fiber_rows(inventory, select_onus_for_run(inventory, run))
    )


def own_fiber_outbox(inventory: Inventory, run: Run) -> DataFrame:
    """Build fibers by the reservation in ``onu_origins``, so ONUs with duplicate names each get their own port."""
    onus = join_salted(
        select_onus_for_run(inventory, run), inventory["onu_origins"], "onu_id"
    )
    return build_fiber_documents(
        build_fiber_rows(inventory, onus, "id_reservation_onu")
    )


FIBER_LOAD = LoadSpec(FIBERS, fiber_outbox)
OWN_FIBER_LOAD = LoadSpec(FIBERS, own_fiber_outbox)


def migrate_fibers(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Load a fiber for each loaded ONU with a matching port. If several match, all are listed and the last is the input."""
    return (
        run_load(spark, data_dir, run, FIBER_LOAD)
        .filter("input_count > 0")
        .select(*COLUMNS)
    )


def get_undelivered_macs(api_log: DataFrame) -> DataFrame:
    """Return the MACs for which a fiber was posted but never accepted."""
    attempted_macs = (
        filter_not_null(posts(api_log, FIBERS), "ref")
        .groupBy("ref")
        .agg(bool_or(is_accepted()).alias("accepted"))
    )
    return attempted_macs.filter("NOT accepted").select("ref")


def migrate_fibers_for_macs(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Rerun the fiber load for the run's MAC list, defaulting to the MACs that failed in the call log."""
    if run.macs is None:
        run = replace(
            run,
            macs=truncate_lineage(
                get_undelivered_macs(Inventory(spark, data_dir)["api_log"])
            ),
        )
    return (
        run_load(spark, data_dir, run, FIBER_LOAD)
        .filter("input_count > 0")
        .select(*COLUMNS, "mac")
    )


def diagnose_fiber_matches(inventory: Inventory, run: Run) -> DataFrame:
    """Return the lookup keys and match ``status`` per ONU and complete path. An ONU without a path gets one row."""
    onus = select_onus_for_run(inventory, run)
    lookup_keys = ("nap_code", "splitter_code", "port_number")
    candidates_by_path = search_splitter_ports(inventory, onus).groupBy(
        "mac", "id_reservation_onu", *lookup_keys
    )
    paths = truncate_lineage(candidates_by_path.agg(F.max("reach").alias("reach")))
    return join_children(onus, paths, "mac", "id_reservation_onu").select(
        "onu_pos",
        "id_reservation_onu",
        col("mac").alias("onu_name"),
        *lookup_keys,
        status().alias("status"),
    )


def diagnose_fibers(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Report the port match status for each loaded ONU and each of its paths, without posting anything."""
    inventory = Inventory(spark, data_dir)
    loader = Loader(inventory, run)
    if not loader.has_project():
        return diagnose_fiber_matches(inventory, run).limit(0)
    diagnoses = (loader.out / "diagnoses" / loader.label).store(
        lambda: diagnose_fiber_matches(inventory, run)
    )
    entries = diagnoses.select(
        col("onu_name").alias("ref"), render_json(struct("*")).alias("diagnosis")
    )
    loader.log.record(FIBERS.section, f"diagnoses-{loader.label}", entries)
    return diagnoses
