"""A persistent ledger that maps natural keys to the ids assigned by the target."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    floor,
    regexp_replace,
    sha2,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructType

from fibershift.functions.clock import to_microseconds
from fibershift.operators.filters import filter_not_null, split_by_condition
from fibershift.operators.grouping import last_per_key
from fibershift.operators.skew import join_salted, disable_broadcast
from fibershift.plans.calls import deduplicate_calls, agg_latest_call
from fibershift.session import truncate_lineage
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import ACTIVATIONS
from fibershift.sources.responses import parse_created_records
from fibershift.storage import BatchTable, Folder, UpsertTable, resolve_output_folder

LEDGER_KEY = ("resource", "ref")
RECEIPT_SCHEMA = (
    "call_id bigint, resource string, ref string, sent_at timestamp, target_id bigint"
)
UNREADABLE_SCHEMA = "call_id bigint, resource string, ref string, body string"
TOTAL_SCHEMA = (
    "resource string, ref string, target_id bigint, last struct<sent_at:timestamp,call_id:bigint>, "
    "first_sent_at timestamp, accepted_posts bigint"
)
# Matches the payload fields that vary between POSTs of the same record.
VOLATILE_FIELDS = r'"(?:createdDate|fingerprint)"\s*:\s*(?:null|"[^"]*")'


class IdTotalsTable(UpsertTable):
    """Aggregates per natural key and target id. They merge incrementally, so a batch only needs its own calls."""

    def combine(self, df: DataFrame) -> DataFrame:
        agg_funcs = {
            "last": F.max,
            "first_sent_at": F.min,
            "accepted_posts": F.sum,
            "batch_no": F.max,
        }
        return df.groupBy(*self.keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )


class IdLedger:
    """Stores deduplicated accepted POSTs in ``receipts``, partitioned by arrival day, and their totals in ``entries``.

    Each day is merged from its own partition only. Merging is idempotent and does not depend on how calls are
    ordered or batched.
    """

    def __init__(self, folder: Folder):
        self.receipts = BatchTable(folder / "receipts", RECEIPT_SCHEMA)
        self.unreadable = BatchTable(folder / "unreadable_replies", UNREADABLE_SCHEMA)
        self.entries = IdTotalsTable(
            folder / "entries",
            StructType.fromDDL(TOTAL_SCHEMA),
            [*LEDGER_KEY, "target_id"],
        )

    def merge(self, api_log: DataFrame) -> None:
        """Ingest new calls and commit one batch of entries for each new day partition."""
        self._record(api_log)
        partitions = [
            partition
            for part in self.receipts.parts()
            for partition in part.children("day=")
        ]
        self.entries.catch_up(
            len(partitions), lambda batch_no: self.totals_of(partitions[batch_no])
        )

    def totals_of(self, partition: Folder) -> DataFrame:
        grouped = self.receipts.read([partition]).groupBy(*self.entries.keys)
        first_sent_at = F.min("sent_at").alias("first_sent_at")
        post_count = count("*").alias("accepted_posts")
        return grouped.agg(agg_latest_call().alias("last"), first_sent_at, post_count)

    def read(self) -> DataFrame:
        """Return one entry per natural key. ``distinct_ids`` above 1 means the record was created more than once."""
        totals = (
            self.entries.read()
            .groupBy(*LEDGER_KEY)
            .agg(
                F.max(struct("last.*", "target_id")).alias("last"),
                F.min("first_sent_at").alias("first_sent_at"),
                F.sum("accepted_posts").alias("accepted_posts"),
                count("*").alias("distinct_ids"),
            )
        )
        time_columns = "first_sent_at", "last.sent_at AS last_sent_at"
        return totals.selectExpr(
            *LEDGER_KEY,
            "last.target_id",
            "last.call_id",
            *time_columns,
            "accepted_posts",
            "distinct_ids",
        )

    def _record(self, api_log: DataFrame) -> None:
        valid, invalid = split_by_condition(
            parse_created_records(api_log), col("target_id").isNotNull()
        )
        invalid_calls = deduplicate_calls(invalid, *LEDGER_KEY, "body")
        self.unreadable.append(
            invalid_calls.join(self.unreadable.read(), "call_id", "left_anti")
        )
        day = date_from_unix_date(
            floor(unix_micros("logged_at") / to_microseconds(timedelta(days=1)))
        )
        receipts = deduplicate_calls(
            filter_not_null(valid, "ref"),
            *LEDGER_KEY,
            "sent_at",
            "target_id",
            day.alias("day"),
        )
        new_receipts = receipts.join(self.receipts.read(), "call_id", "left_anti")
        self.receipts.append(new_receipts.hint("rebalance", "day"), ["day"])


def upsert_id_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert accepted POSTs from the API call log into ``id_ledger`` in daily batches and return the full ledger."""
    ledger = IdLedger(resolve_output_folder(spark, out_dir) / "id_ledger")
    ledger.merge(Inventory(spark, data_dir)["api_log"])
    return ledger.read()


def list_surplus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate target ids created by repeated POSTs of one payload, each with the id from the latest POST.

    Different payloads can legitimately share a key (e.g. two VLANs with the same tag), so a POST is a duplicate only
    if its request body also matches. Activations are excluded because identical ones are sent intentionally, one per
    terminal of a contract.
    """
    api_log = Inventory(spark, data_dir)["api_log"].filter(
        col("resource") != ACTIVATIONS.name
    )
    created = parse_created_records(api_log.dropna(subset=["ref", "request"])).filter(
        "target_id IS NOT NULL"
    )
    dedup_keys = [*LEDGER_KEY, "content"]
    hashed = created.withColumn(
        "content", sha2(regexp_replace("request", VOLATILE_FIELDS, ""), 256)
    )
    records = truncate_lineage(
        hashed.groupBy(*dedup_keys, "target_id").agg(agg_latest_call().alias("last"))
    )
    latest_ids = last_per_key(records, dedup_keys, "last").selectExpr(
        *dedup_keys, "target_id AS kept_id"
    )
    # Disable broadcast: latest_ids has one row per payload, but Catalyst estimates it at a small fraction of the compressed log.
    duplicates = join_salted(records, disable_broadcast(latest_ids), dedup_keys).filter(
        "target_id <> kept_id"
    )
    return duplicates.selectExpr(
        *LEDGER_KEY,
        "target_id AS surplus_id",
        "kept_id",
        "last.call_id",
        "last.sent_at",
    )
