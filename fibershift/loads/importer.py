"""Entry point for running selected load modes against a single snapshot of the target."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from fibershift.loads.activations import ACTIVATION_LOAD
from fibershift.loads.ctos import CTO_LOAD
from fibershift.loads.fibers import FIBER_LOAD
from fibershift.loads.loader import Loader, is_ready
from fibershift.loads.olts import OLT_LOAD
from fibershift.loads.onus import ONU_LOAD
from fibershift.loads.packages import PACKAGE_LOAD
from fibershift.loads.services import SERVICE_LOAD
from fibershift.loads.vlans import VLAN_LOAD, with_new_vlans
from fibershift.operators.grouping import union_all
from fibershift.plans.calls import is_accepted, posts
from fibershift.run import Run
from fibershift.session import map_concurrently, create_small_df
from fibershift.sinks.audit_log import WARNING_SECTION
from fibershift.sinks.call_log import CallLog
from fibershift.sinks.rehearsal import accept_named, build_dry_run_transport
from fibershift.sources.inventory import Inventory
from fibershift.sources.responses import parse_created_records
from fibershift.sources.schemas import SOURCE_TABLES, TARGET_TABLES
from fibershift.storage import resolve_output_folder

LOADS_BY_MODE = {
    "olt": (OLT_LOAD,),
    "cto": (CTO_LOAD,),
    "onu": (ONU_LOAD,),
    "fibra": (FIBER_LOAD,),
    "servico": (VLAN_LOAD, SERVICE_LOAD),
    "pacote": (PACKAGE_LOAD,),
    "ativacao": (ACTIVATION_LOAD,),
}
INPUT_TABLES = [
    name
    for name in (*SOURCE_TABLES, *TARGET_TABLES, "plan_mapping")
    if name != "target_fibers"
]
IMPORT_SCHEMA = (
    "section string, mode string, project_id bigint, sent bigint, held bigint"
)


def _load_services(inventory: Inventory, run: Run) -> list[DataFrame]:
    """Post the VLANs, then the services using the assigned VLAN ids. New VLAN replies trigger a new service outbox."""
    loader = Loader(inventory, run)
    vlan_outboxes = loader.execute(VLAN_LOAD)
    replies = loader.replies(VLAN_LOAD.resource)
    created_vlans = parse_created_records(replies.read()).selectExpr(
        "target_id AS id", "int(ref) AS vid"
    )
    service_loader = Loader(
        with_new_vlans(inventory, created_vlans), run, f"_after{replies.next_number()}"
    )
    return vlan_outboxes + service_loader.execute(SERVICE_LOAD)


def run_import(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    modes: Sequence[str] = tuple(LOADS_BY_MODE),
) -> DataFrame:
    """Run the selected modes against the current snapshot and return sent and held counts per log section.

    The snapshot is not refreshed between loads, except that services also see the VLANs their mode just posted.
    """
    if not modes or any(mode not in LOADS_BY_MODE for mode in modes):
        raise ValueError(
            f"Choose modes from {', '.join(LOADS_BY_MODE)}; got {list(modes)}"
        )
    inventory = Inventory(spark, data_dir)
    inventory.check_schemas(INPUT_TABLES)
    run = replace(
        run,
        out_dir=resolve_output_folder(spark, run.out_dir).path,
        transport=run.transport or build_dry_run_transport(),
    )
    loader = Loader(inventory, run)
    if not loader.has_project():
        return create_small_df(
            spark, [(WARNING_SECTION, None, None, 0, 0)], IMPORT_SCHEMA
        )

    def run_mode(mode: str) -> list[DataFrame]:
        return (
            _load_services(inventory, run)
            if SERVICE_LOAD in LOADS_BY_MODE[mode]
            else loader.execute(*LOADS_BY_MODE[mode])
        )

    selected_modes = [mode for mode in LOADS_BY_MODE if mode in modes]
    return union_all(
        outbox.select(
            lit(load.resource.section).alias("section"),
            lit(mode).alias("mode"),
            lit(inventory.project_id).cast("long").alias("project_id"),
            count_if(is_ready()).alias("sent"),
            count("hold_reason").alias("held"),
        )
        for mode, outboxes in zip(
            selected_modes, map_concurrently(spark, run_mode, selected_modes)
        )
        for load, outbox in zip(LOADS_BY_MODE[mode], outboxes)
    )


def record_import_calls(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Run a full import, posting each document once, and count the logged posts by resource and key.

    The call log is ``api_log.parquet`` in the output folder, and later runs append to it. The default dry-run
    transport rejects documents without a natural key, so a dry run shows how many are missing one.
    """
    output_folder = resolve_output_folder(spark, run.out_dir)
    transport = run.transport or build_dry_run_transport(accept_named)
    run_import(
        spark,
        data_dir,
        replace(run, out_dir=output_folder.path, transport=transport, retry=False),
    )
    calls_by_key = posts(CallLog(output_folder).read()).groupBy("resource", "ref")
    return calls_by_key.agg(
        count("*").alias("posts"), count_if(is_accepted()).alias("accepted")
    )
