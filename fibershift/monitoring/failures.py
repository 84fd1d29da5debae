"""Analyze failed POST requests and detect target outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    regexp_replace,
    unix_micros,
)

from fibershift.functions.clock import to_microseconds, time_bucket_start
from fibershift.functions.jsontext import json_string, with_parsed_json
from fibershift.operators.grouping import flag_has_match
from fibershift.operators.ordering import number_rows, rank_by_count
from fibershift.operators.skew import join_salted
from fibershift.plans.calls import (
    deduplicate_calls,
    is_accepted,
    is_post,
    agg_latest_call,
    posts,
)
from fibershift.session import truncate_lineage
from fibershift.sources.inventory import Inventory

SLOT = timedelta(minutes=5)
MIN_CALLS_PER_SLOT = 5


def rank_reply_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank POST errors per resource by status and message (numbers masked), and count undelivered records."""
    post_calls = posts(Inventory(spark, data_dir)["api_log"])
    pattern = regexp_replace(json_string("reply", "$.message"), "[0-9]+", "#").alias(
        "pattern"
    )
    failed_posts = with_parsed_json(post_calls.filter(~is_accepted()), "body", "reply")
    errors = deduplicate_calls(failed_posts, "resource", "status", "ref", pattern)
    error_keys = ["resource", "status", "pattern"]
    per_record = errors.groupBy(*error_keys, "ref").agg(
        count("*").alias("errors"), F.min("call_id").alias("first_call_id")
    )
    flagged = flag_has_match(
        per_record, post_calls.filter(is_accepted()), ["resource", "ref"], "delivered"
    )
    totals = flagged.groupBy(*error_keys).agg(
        F.sum("errors").alias("errors"),
        count("ref").alias("refs"),
        expr("count_if(ref IS NOT NULL AND NOT delivered) AS open_refs"),
        F.min("first_call_id").alias("first_call_id"),
    )
    ranked = rank_by_count(totals, "errors", "error_rank", "resource")
    return ranked.withColumn("error_rank", col("error_rank").cast("int"))


def is_target_failure() -> Column:
    """Return a predicate for target-side failures: no response or a server error."""
    return col("status").isNull() | (col("status") >= 500)


def aggregate_traffic_by_slot(log: DataFrame) -> DataFrame:
    """Count calls and failures per five-minute ``slot`` and run."""
    calls = deduplicate_calls(
        log,
        time_bucket_start("sent_at", SLOT).alias("slot"),
        "run_id",
        "method",
        "status",
    )
    return calls.groupBy("slot", "run_id").agg(
        count("*").alias("calls"),
        count_if(is_target_failure()).alias("failed"),
        count_if(is_target_failure() & is_post()).alias("failed_posts"),
    )


def find_outage_slots(traffic: DataFrame) -> DataFrame:
    """Return the slots in which most calls failed. Consecutive slots share an ``outage`` ID."""
    slots = traffic.groupBy("slot").agg(
        F.sum("calls").alias("calls"), F.sum("failed").alias("failed")
    )
    outage_slots = slots.filter(
        (col("calls") >= MIN_CALLS_PER_SLOT) & (2 * col("failed") > col("calls"))
    ).select("slot")
    outage_id = unix_micros("slot") - col("row_no") * to_microseconds(SLOT)
    return number_rows(outage_slots, "slot").select("slot", outage_id.alias("outage"))


def find_target_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contiguous target outage with counts of the affected calls, POSTs and runs."""
    traffic = truncate_lineage(
        aggregate_traffic_by_slot(Inventory(spark, data_dir)["api_log"])
    )
    return (
        join_salted(traffic, find_outage_slots(traffic), "slot", "inner")
        .groupBy("outage")
        .agg(
            F.min("slot").alias("started_at"),
            (F.max("slot") + lit(SLOT)).alias("ended_at"),
            *(F.sum(name).alias(name) for name in ("calls", "failed", "failed_posts")),
            count_distinct("run_id").alias("runs"),
        )
        .drop("outage")
    )


def list_outage_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose POSTs failed during an outage and that were never delivered, before or after it."""
    log = Inventory(spark, data_dir)["api_log"]
    failed_posts = (
        posts(log)
        .filter(is_target_failure() & col("ref").isNotNull())
        .withColumn("slot", time_bucket_start("sent_at", SLOT))
    )
    outage_slots = find_outage_slots(aggregate_traffic_by_slot(log))
    outage_failures = join_salted(
        deduplicate_calls(failed_posts, "resource", "ref", "sent_at", "slot"),
        outage_slots,
        "slot",
        "left_semi",
    )
    records = outage_failures.groupBy("resource", "ref").agg(
        count("*").alias("failed_posts"),
        agg_latest_call()["call_id"].alias("last_call_id"),
    )
    delivered = posts(log).filter(is_accepted()).select("resource", "ref").distinct()
    return records.join(delivered, ["resource", "ref"], "left_anti")
