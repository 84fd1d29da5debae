"""API call volume and latency metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from fibershift.functions.jsontext import render_json
from fibershift.operators.filters import filter_not_null
from fibershift.plans.calls import (
    deduplicate_calls,
    filter_get_calls,
    is_accepted,
    is_post,
)
from fibershift.sources.inventory import Inventory

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of an estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# This many counters keep the frequent-items sketch error below 0.03% of all lookups.
LOOKUP_COUNTERS = 10_000
# Lower than the 0.5% reporting threshold by more than the sketch error, to avoid false negatives.
MIN_LOOKUP_FREQUENCY = 0.0045


def summarize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run: time range, call counts, accepted POSTs, total latency and repeated lookups."""
    calls = deduplicate_calls(
        Inventory(spark, data_dir)["api_log"],
        "run_id",
        "sent_at",
        "method",
        "resource",
        "ref",
        "status",
        "latency_ms",
    )
    is_get = col("method") == "GET"
    metrics = {
        "calls": count("*"),
        "posts": count_if(is_post()),
        "accepted_posts": count_if(is_post() & is_accepted()),
        "unanswered": count_if(col("status").isNull()),
        "repeated_gets": count_if(is_get) - count_distinct(when(is_get, struct("ref"))),
        "wait_ms": F.sum(coalesce("latency_ms", lit(0))),
    }
    per_resource = calls.groupBy("run_id", "resource").agg(
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    resource_sort_key = when(col("posts") > 0, struct(-col("posts"), "resource"))
    return per_resource.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in metrics),
        F.min(resource_sort_key)["resource"].alias("main_resource"),
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the target's median and tail latency per HTTP method and resource."""
    timed_calls = filter_not_null(Inventory(spark, data_dir)["api_log"], "latency_ms")
    estimates = percentile_approx(
        "latency_ms", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        deduplicate_calls(timed_calls, "method", "resource", "latency_ms")
        .groupBy("method", "resource")
        .agg(
            count("*").alias("calls"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def approx_frequent_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which lookups account for at least 0.5% of all GET calls and are worth caching."""
    lookups = deduplicate_calls(
        filter_get_calls(Inventory(spark, data_dir)["api_log"]), "resource", "ref"
    )
    top_k = lookups.select(
        render_json(struct("resource", "ref")).alias("lookup")
    ).selectExpr(
        f"approx_top_k(lookup, {int(2 / MIN_LOOKUP_FREQUENCY)}, {LOOKUP_COUNTERS}) AS top",
        "count(*) AS total_gets",
    )
    lookup_counts = top_k.select(inline("top"), "total_gets")
    frequent = lookup_counts.filter(
        col("count") >= MIN_LOOKUP_FREQUENCY * col("total_gets")
    )
    parsed = frequent.withColumn(
        "lookup", from_json("item", "resource string, ref string")
    )
    return parsed.selectExpr("lookup.*", "count AS calls", "total_gets")
