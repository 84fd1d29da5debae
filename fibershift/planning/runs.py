"""Load duration estimates and rollback planning. Neither makes any API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, lit, struct, try_divide

from fibershift.loads.importer import LOADS_BY_MODE
from fibershift.loads.loader import LoadSpec, is_ready
from fibershift.loads.network import PLANT_STAGES, SERVICE_STAGES
from fibershift.loads.vlans import with_new_vlans
from fibershift.plans.calls import deduplicate_calls, is_accepted, posts
from fibershift.run import Run
from fibershift.session import map_concurrently, create_small_df
from fibershift.sources.inventory import Inventory
from fibershift.sources.responses import parse_created_records

# Reverse dependency order: records must be deleted before the records they reference.
ROLLBACK_ORDER = [
    load.resource.name
    for stage in reversed(PLANT_STAGES + SERVICE_STAGES)
    for load in stage
]


def estimate_load_duration(
    spark: SparkSession, data_dir: str, run: Run = Run(), calls_in_flight: int = 8
) -> DataFrame:
    """Estimate the document count and duration in seconds for each section of an import.

    Time per document is the total POST latency of previous runs divided by the number of accepted POSTs, so it
    includes auth challenges and retries. The estimate is null for a resource with no timed, accepted POST yet.
    """
    inventory = Inventory(spark, data_dir)
    inventory = with_new_vlans(
        inventory, inventory["vlan"].selectExpr("id", "vlan AS vid")
    )
    loads = (
        []
        if inventory.project_id is None
        else [load for mode_loads in LOADS_BY_MODE.values() for load in mode_loads]
    )

    def count_ready_documents(load: LoadSpec) -> tuple[str, str, int]:
        return (
            load.resource.section,
            load.resource.name,
            load.outbox(inventory, run).filter(is_ready()).count(),
        )

    document_counts = map_concurrently(spark, count_ready_documents, loads)
    sections = create_small_df(
        spark, document_counts, "section string, resource string, documents bigint"
    )
    timed_posts = posts(inventory["api_log"]).filter("latency_ms IS NOT NULL")
    distinct_posts = deduplicate_calls(timed_posts, "resource", "status", "latency_ms")
    ms_per_document = try_divide(F.sum("latency_ms"), count_if(is_accepted())).alias(
        "ms_per_document"
    )
    with_latency = sections.join(
        distinct_posts.groupBy("resource").agg(ms_per_document), "resource", "left"
    ).drop("resource")
    return with_latency.withColumn(
        "seconds", col("documents") * col("ms_per_document") / (1000 * calls_in_flight)
    )


def plan_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target records created by each previous run, with the rollback ``step`` that deletes them.

    ``reused`` flags records whose id was also returned to other runs, which may depend on them.
    """
    api_log = Inventory(spark, data_dir)["api_log"].filter(
        col("resource").isin(ROLLBACK_ORDER)
    )
    grouped_by_record = (
        parse_created_records(api_log)
        .filter("target_id IS NOT NULL")
        .groupBy("resource", "target_id")
    )
    records = grouped_by_record.agg(
        F.min(struct("sent_at", "call_id", "run_id", "ref")).alias("first"),
        (F.min("run_id") != F.max("run_id")).alias("reused"),
    )
    step = (
        array_position(lit(ROLLBACK_ORDER), col("resource")).cast("int").alias("step")
    )
    return records.select(
        "first.run_id", step, "resource", "target_id", "first.ref", "reused"
    )
