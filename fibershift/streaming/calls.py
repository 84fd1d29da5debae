"""Tables maintained incrementally from the API call stream. Calls are deduplicated, and late data is never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lag, lit, when

from fibershift.functions.clock import time_bucket_start
from fibershift.functions.columns import first_matching_label
from fibershift.functions.jsontext import json_string, with_parsed_json
from fibershift.operators.filters import filter_not_null
from fibershift.operators.skew import join_salted
from fibershift.plans.calls import (
    is_accepted,
    is_post,
    is_rejected,
    agg_latest_call,
    posts,
)
from fibershift.sinks.delivery import FINGERPRINT_PATH, challenges
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import OLTS
from fibershift.storage import UpsertTable, resolve_output_folder
from fibershift.streaming.feed import Feed

SESSION_GAP = timedelta(minutes=5)
CHALLENGE_RESPONSE_TIMEOUT = timedelta(minutes=10)


def deduplicate_calls(log_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate calls by ``call_id``. The state store holds only the ids."""
    return log_df.select("call_id", *columns).dropDuplicates(["call_id"])


def stream_call_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain hourly counts of accepted, refused and failed calls per method and resource in ``call_outcomes``."""
    folder = resolve_output_folder(spark, out_dir) / "call_outcomes"
    hour_start = time_bucket_start("sent_at", timedelta(hours=1))
    log_df = feed.read(Inventory(spark, data_dir), "api_log").withColumn(
        "hour_start", hour_start
    )
    key_columns = ["hour_start", "method", "resource"]
    totals_df = (
        deduplicate_calls(log_df, *key_columns, "status", "latency_ms")
        .groupBy(*key_columns)
        .agg(
            count("*").alias("calls"),
            count_if(is_accepted()).alias("accepted"),
            count_if(is_rejected()).alias("refused"),
            count_if(~is_accepted() & ~is_rejected()).alias("failed"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )
    table = UpsertTable(folder / "table", totals_df.schema, key_columns)
    feed.upsert(totals_df, table, folder / "progress")
    return table.read()


def stream_delivery_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Track in ``delivery_state`` whether each posted record is delivered, refused or retryable."""
    folder = resolve_output_folder(spark, out_dir) / "delivery_state"
    posts_df = filter_not_null(
        posts(feed.read(Inventory(spark, data_dir), "api_log")), "ref"
    )
    key_columns = ["resource", "ref"]
    totals_df = (
        deduplicate_calls(posts_df, *key_columns, "sent_at", "status")
        .groupBy(*key_columns)
        .agg(
            count("*").alias("attempts"),
            agg_latest_call("status")["call_id"].alias("last_call_id"),
            agg_latest_call("status")["status"].alias("last_status"),
            F.min(when(is_accepted(), col("sent_at"))).alias("delivered_at"),
        )
    )
    state_conditions = {
        "DELIVERED": col("delivered_at").isNotNull(),
        "REFUSED": is_rejected("last_status"),
    }
    state = first_matching_label(state_conditions, "RETRY").alias("state")
    state_df = totals_df.select(
        *key_columns, state, "attempts", "last_call_id", "last_status", "delivered_at"
    )
    table = UpsertTable(folder / "table", state_df.schema, key_columns)
    feed.upsert(state_df, table, folder / "progress")
    return table.read()


def _build_challenge_events(log_df: DataFrame) -> DataFrame:
    """Build a stream that emits one row per challenge on arrival, plus one row per matching answer.

    The join key includes a time bucket to avoid a hot key when a host is challenged very often.
    """
    posts_df = posts(log_df, OLTS)
    join_keys = ["run_id", "ref", "fingerprint"]
    challenges_df = deduplicate_calls(challenges(posts_df), *join_keys, "sent_at").toDF(
        "challenge_call_id", *join_keys, "challenged_at"
    )
    parsed_df = with_parsed_json(posts_df, "request", "document")
    with_fingerprint_df = parsed_df.withColumn(
        "fingerprint", json_string("document", FINGERPRINT_PATH)
    )
    answers_df = deduplicate_calls(
        with_fingerprint_df.dropna(subset=join_keys), *join_keys, "sent_at", "status"
    )
    deadline = col("challenged_at") + lit(CHALLENGE_RESPONSE_TIMEOUT)
    candidate_slots = array(
        time_bucket_start("challenged_at", CHALLENGE_RESPONSE_TIMEOUT),
        time_bucket_start(deadline, CHALLENGE_RESPONSE_TIMEOUT),
    )
    pairs_df = (
        challenges_df.withColumn("slot", explode(candidate_slots))
        .join(
            answers_df.withColumn(
                "slot", time_bucket_start("sent_at", CHALLENGE_RESPONSE_TIMEOUT)
            ),
            [*join_keys, "slot"],
        )
        .filter((col("sent_at") > col("challenged_at")) & (col("sent_at") <= deadline))
    )
    return pairs_df.unionByName(challenges_df, allowMissingColumns=True).selectExpr(
        "challenge_call_id",
        "call_id AS answer_call_id",
        "ref",
        "fingerprint",
        "challenged_at",
        "status AS answer_status",
    )


def stream_challenge_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Join fingerprint challenges to the POST calls that answer them within ten minutes, writing ``challenge_pairs``.

    Returns the pairs matched so far, plus unanswered challenges with null answer columns.
    """
    folder = resolve_output_folder(spark, out_dir) / "challenge_pairs"
    events_df = _build_challenge_events(
        feed.read(Inventory(spark, data_dir), "api_log")
    )
    feed.run(
        events_df.writeStream.format("parquet").option("path", (folder / "table").path),
        folder / "progress",
    )
    stored_df = spark.read.schema(events_df.schema).parquet((folder / "table").path)
    pairs_df = filter_not_null(stored_df, "answer_call_id")
    answered_ids_df = pairs_df.select("challenge_call_id").distinct()
    return pairs_df.unionByName(
        stored_df.filter("answer_call_id IS NULL").join(
            answered_ids_df, "challenge_call_id", "left_anti"
        )
    )


def merge_slots_into_sessions(slots_df: DataFrame) -> DataFrame:
    """Merge each run's time slots into sessions. A run has at most one slot per five minutes, regardless of volume."""
    run_window = Window.partitionBy("run_id").orderBy("slot")
    starts_new_session = col("started_at") > lag("ended_at").over(run_window) + lit(
        SESSION_GAP
    )
    sessionized_df = slots_df.withColumn("after_gap", starts_new_session).withColumn(
        "session", count_if("after_gap").over(run_window)
    )
    return (
        sessionized_df.groupBy("run_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("calls").alias("calls"),
            F.sum("accepted_posts").alias("accepted_posts"),
        )
        .drop("session")
    )


def stream_run_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain each run's sessions in ``run_sessions``. A session ends after more than five minutes of inactivity.

    The stream aggregates calls into time slots that are too short to contain a session gap. Each micro-batch then
    replaces all sessions of the affected runs, so no stale rows remain when a late call merges two sessions.
    """
    folder = resolve_output_folder(spark, out_dir) / "run_sessions"
    calls_df = deduplicate_calls(
        feed.read(Inventory(spark, data_dir), "api_log"),
        "run_id",
        "sent_at",
        "method",
        "status",
    )
    totals_df = calls_df.groupBy(
        "run_id", time_bucket_start("sent_at", SESSION_GAP).alias("slot")
    ).agg(
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
        count("*").alias("calls"),
        count_if(is_post() & is_accepted()).alias("accepted_posts"),
    )
    slots_table = UpsertTable(folder / "slots", totals_df.schema, ["run_id", "slot"])
    sessions_table = UpsertTable(
        folder / "table",
        merge_slots_into_sessions(slots_table.read()).schema,
        ["run_id"],
    )

    def upsert_sessions(batch_no: int) -> None:
        affected_runs_df = slots_table.changed_in(batch_no).select("run_id").distinct()
        sessions_table.upsert(
            merge_slots_into_sessions(
                join_salted(slots_table.read(), affected_runs_df, "run_id", "left_semi")
            ),
            batch_no,
        )

    feed.upsert(totals_df, slots_table, folder / "progress", upsert_sessions)
    return sessions_table.read()
