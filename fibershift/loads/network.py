"""Migrate a whole network in dependency-ordered stages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from fibershift.loads.activations import ACTIVATION_LOAD
from fibershift.loads.ctos import CTO_LOAD
from fibershift.loads.fibers import OWN_FIBER_LOAD
from fibershift.loads.loader import LoadSpec, Loader, is_ready
from fibershift.loads.olts import OLT_LOAD
from fibershift.loads.onus import ONU_LOAD, extract_reservation_id
from fibershift.loads.packages import PACKAGE_LOAD
from fibershift.loads.services import SERVICE_LOAD
from fibershift.loads.vlans import VLAN_LOAD
from fibershift.operators.grouping import flag_has_match, union_all
from fibershift.plans.calls import is_accepted
from fibershift.run import Run
from fibershift.session import map_concurrently, create_small_df
from fibershift.sinks.rehearsal import accept_and_echo, build_dry_run_transport
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import ONUS, Resource
from fibershift.sources.responses import to_snapshot_schema, parse_created_records
from fibershift.sources.snapshots import fetch_snapshot
from fibershift.storage import resolve_output_folder, publish_version

# Each stage depends on ids that the target assigns in earlier stages. The plant and service pipelines are independent.
PLANT_STAGES = ((CTO_LOAD,), (ONU_LOAD,), (OWN_FIBER_LOAD,))
SERVICE_STAGES = (
    (OLT_LOAD, VLAN_LOAD),
    (SERVICE_LOAD,),
    (PACKAGE_LOAD,),
    (ACTIVATION_LOAD,),
)
STAGE_SUMMARY_SCHEMA = "stage int, section string, documents bigint, held bigint, accepted bigint, undelivered bigint"

SnapshotRefresher = Callable[[Loader, Resource], DataFrame]


def _get_accepted_replies(loader: Loader, resource: Resource) -> DataFrame:
    replies = loader.replies(resource).read()
    return replies.filter(
        is_accepted() & (col("path") == resource.path(loader.inventory.project_id))
    )


def refresh_from_replies(loader: Loader, resource: Resource) -> DataFrame:
    """Rebuild the snapshot from accepted posts, in id order. The replies must contain the full record."""
    created_records = parse_created_records(
        _get_accepted_replies(loader, resource)
    ).filter("target_id IS NOT NULL")
    return to_snapshot_schema(
        created_records, resource, col("target_id"), loader.inventory.project_id
    ).distinct()


def refresh_by_fetching(
    loader: Loader, resource: Resource, paging: str | None = None
) -> DataFrame:
    """Fetch the current snapshot from the target API."""
    with loader.transport.turn():
        return fetch_snapshot(
            resource, loader.inventory.project_id, loader.transport, loader.out, paging
        )


def onu_origins(loader: Loader) -> DataFrame:
    """Map each ONU accepted so far to its source reservation."""
    records_by_onu = parse_created_records(_get_accepted_replies(loader, ONUS)).groupBy(
        col("target_id").alias("onu_id")
    )
    return records_by_onu.agg(
        F.min(extract_reservation_id()).alias("id_reservation_onu")
    )


def _refresh_inventory(
    loader: Loader, loads: Sequence[LoadSpec], refresh: SnapshotRefresher
) -> Inventory:
    """Refresh and publish the snapshots affected by ``loads``, and return an inventory that uses them."""
    changed_resources = [load.resource for load in loads if load.resource.snapshot]
    tables = {
        resource.snapshot: refresh(loader, resource) for resource in changed_resources
    }
    if ONUS in changed_resources:
        tables["onu_origins"] = onu_origins(loader)
    folder = loader.out / "snapshots"
    published = map_concurrently(
        folder.spark, lambda name: publish_version(tables[name], folder / name), tables
    )
    return loader.inventory.replacing(**dict(zip(tables, published)))


def _summarize_load(
    stage: int, loader: Loader, load: LoadSpec, outbox: DataFrame
) -> DataFrame:
    return flag_has_match(
        outbox, _get_accepted_replies(loader, load.resource), "doc_key", "delivered"
    ).select(
        lit(stage).alias("stage"),
        lit(load.resource.section).alias("section"),
        count("*").alias("documents"),
        count("hold_reason").alias("held"),
        count_if(is_ready() & col("delivered")).alias("accepted"),
        count_if(is_ready() & ~col("delivered")).alias("undelivered"),
    )


def _run_stages(
    inventory: Inventory,
    run: Run,
    refresh: SnapshotRefresher,
    stages: Sequence[Sequence[LoadSpec]],
) -> DataFrame:
    """Run the stages in order and return one summary row per load.

    Each outbox label includes the number of upstream reply batches, so it is rebuilt exactly when that number grows.
    """
    summaries, upstream_batch_count = [], 0
    for stage, loads in enumerate(stages, 1):
        loader = Loader(inventory, run, f"_after{upstream_batch_count}")
        summaries += [
            _summarize_load(stage, loader, *load_and_outbox)
            for load_and_outbox in zip(loads, loader.execute(*loads))
        ]
        upstream_batch_count += sum(
            loader.replies(load.resource).next_number() for load in loads
        )
        if stage < len(stages):
            inventory = _refresh_inventory(loader, loads, refresh)
    return union_all(summaries)


def migrate_whole_network(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    refresh: SnapshotRefresher = refresh_from_replies,
) -> DataFrame:
    """Run all loads in dependency order into a target that contains only its project and ONU models.

    After each stage, the snapshots of the loaded collections are refreshed so the next stage can look up their ids.
    On restart, the job posts only documents that are not yet accepted, and rebuilds a stage only if an upstream stage
    has received new replies. Returns the held, accepted and undelivered document counts per section.
    """
    if run.page is not None:
        raise ValueError("The whole network cannot be migrated by pages.")
    output_folder = resolve_output_folder(spark, run.out_dir)
    run = replace(
        run,
        out_dir=output_folder.path,
        transport=run.transport or build_dry_run_transport(accept_and_echo),
    )
    inventory = Inventory(spark, data_dir)
    if not Loader(inventory, run).has_project():
        return create_small_df(spark, [], STAGE_SUMMARY_SCHEMA)
    run_stages = partial(_run_stages, inventory, run, refresh)
    return union_all(
        map_concurrently(spark, run_stages, (PLANT_STAGES, SERVICE_STAGES))
    )
