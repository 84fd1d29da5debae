"""Resumable document delivery to the target's REST API.

Every reply is persisted to a table, and a document with an accepted reply is never resent. A task may fail and be
retried between sending a request and committing its reply, so delivery is at-least-once; the duplicate request
carries the same idempotency key.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from fibershift.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_list,
    first_matching_label,
)
from fibershift.functions.documents import document
from fibershift.functions.jsontext import (
    json_fields,
    json_set,
    json_string,
    json_text,
    render_json,
    with_parsed_json,
)
from fibershift.operators.grouping import last_per_key
from fibershift.operators.projections import project_document
from fibershift.operators.skew import join_salted
from fibershift.plans.calls import is_accepted
from fibershift.sinks.journal import Journal
from fibershift.sinks.transport import RestTransport
from fibershift.storage import BatchTable, Folder, create_parquet_writer

PAYLOAD_COLUMNS = ("doc_key", "ref", "request", "context")
REPLY_SCHEMA = (
    "doc_key string, ref string, request string, context string, method string, path string, batch_no int, "
    "sent_at timestamp, latency_ms int, status int, body string, error string"
)
FINGERPRINT_KEYS = ("sshParameters", "fingerprint")
FINGERPRINT_PATH = "$." + ".".join(FINGERPRINT_KEYS)


class ReplyTable(BatchTable):
    """One collection's POST requests and replies, in ``replies/<name>``. Partition names include the run ``label``."""

    def __init__(self, out: Folder, name: str, label: str = ""):
        super().__init__(out / "replies" / name, REPLY_SCHEMA)
        self.all_replies = out / "replies"
        self.label = label

    def reserve_for(self, target: str) -> None:
        """Reserve the output folder for ``target``. Raise if it holds another's replies, which would count as delivered."""
        marker = self.all_replies / f"_target-{quote(target, safe='')}"
        if other_markers := [
            child.name
            for child in self.all_replies.children("_target-")
            if child != marker
        ]:
            raise ValueError(
                f"{self.all_replies.path} is marked {other_markers[0]}; give {target} its own output folder."
            )
        marker.write_text("name.txt", target)

    def parts(self) -> list[Folder]:
        """Return all partitions, oldest first. File writes are atomic, so those of interrupted jobs are included."""
        return self.folder.children("part=")

    def own_parts(self) -> list[Folder]:
        return [
            part for part in self.parts() if part.name.partition("-")[2] == self.label
        ]

    def final(self) -> DataFrame:
        """Return the latest reply for each document."""
        return last_per_key(self.read(), ["path", "doc_key"], ["batch_no", "sent_at"])


def build_payloads(
    df: DataFrame,
    template: Mapping[str, object],
    key: ColumnNames,
    ref: ColumnOrName,
    context: Mapping[str, object] | None = None,
) -> DataFrame:
    """Add the ``PAYLOAD_COLUMNS``.

    ``key`` identifies the document across runs, ``ref`` is the natural key used to search the log, and
    ``context`` is logged but not sent to the target.
    """
    payload_cols = {
        "doc_key": render_json(struct(*as_list(key))),
        "ref": as_column(ref).cast("string"),
        "request": render_json("request"),
        "context": render_json(document(context)) if context else document(None),
    }
    return project_document(df, template, "request").withColumns(payload_cols)


def outcome() -> Column:
    """Classify a request as ACCEPTED, FAILED (no reply) or REJECTED."""
    return first_matching_label(
        {"ACCEPTED": is_accepted(), "FAILED": col("status").isNull()}, "REJECTED"
    )


def post_all(
    payloads: DataFrame,
    path: str,
    transport: RestTransport,
    replies: ReplyTable,
    from_files: bool = False,
) -> None:
    """Post all rows in a single job whose tasks incrementally commit their replies to one new partition.

    ``from_files`` indicates that the rows are read directly from persisted files, so a retried task reads the same
    rows. If the input partitions are also balanced enough, each task posts its own partition and no shuffle is needed.
    """
    replies.reserve_for(transport.target_name())
    partition_counts = (
        payloads.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    num_calls, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    if num_calls:
        batch_no = replies.next_number()
        part = replies.part(batch_no, replies.label)
        request_cols = {
            "method": lit("POST"),
            "path": lit(path),
            "batch_no": lit(batch_no),
        }
        requests = payloads.select(*PAYLOAD_COLUMNS).withColumns(request_cols)
        pre_partitioned = from_files and transport.can_keep_shares(
            part.spark, num_calls, max_partition_rows
        )
        uncommitted_replies = transport.sized_for(part.spark, num_calls).exchange(
            requests, Journal.at(part.full_path()), pre_partitioned
        )
        part.write_once(create_parquet_writer(uncommitted_replies))


def undelivered(payloads: DataFrame, path: str, replies: ReplyTable) -> DataFrame:
    """Return the documents that the ``path`` endpoint has not accepted.

    Only a document's latest batch counts: a challenge may have a success status while the follow-up request fails.
    """
    last_attempt = F.max(struct("batch_no", is_accepted().alias("accepted"))).alias(
        "last_try"
    )
    delivered = (
        replies.read()
        .filter(col("path") == path)
        .groupBy("doc_key")
        .agg(last_attempt)
        .filter("last_try.accepted")
    )
    return join_salted(payloads, delivered, "doc_key", "left_anti")


def sink_rest(
    payloads: DataFrame,
    path: str,
    transport: RestTransport,
    replies: ReplyTable,
    from_files: bool = False,
) -> DataFrame:
    """Post the persisted documents that ``path`` has not yet accepted and return all replies so far."""
    if replies.parts():
        post_all(undelivered(payloads, path, replies), path, transport, replies)
    else:
        post_all(payloads, path, transport, replies, from_files)
    return replies.read()


def challenges(calls: DataFrame) -> DataFrame:
    """Return the calls whose reply asks to confirm a host ``fingerprint``, regardless of HTTP status."""
    parsed = with_parsed_json(calls, "body", "_reply").withColumn(
        "fingerprint", json_string("_reply", "$.fingerprint")
    )
    return parsed.filter("fingerprint IS NOT NULL").drop("_reply")


def build_challenge_responses(calls: DataFrame) -> DataFrame:
    """Return challenged calls with the fingerprint copied into ``request``, skipping requests that already had one."""
    parsed = with_parsed_json(challenges(calls), "request", "_sent")
    unanswered = parsed.filter(
        json_fields("_sent").isNotNull() & json_text("_sent", FINGERPRINT_PATH).isNull()
    )
    updated_request = render_json(
        json_set("_sent", FINGERPRINT_KEYS, col("fingerprint"))
    )
    return unanswered.withColumn("request", updated_request).drop("_sent")


def sink_challenge_retry(
    path: str, transport: RestTransport, replies: ReplyTable
) -> DataFrame:
    """Retry each document whose latest reply is a fingerprint challenge and return the final replies."""
    post_all(
        build_challenge_responses(replies.final().filter(col("path") == path)),
        path,
        transport,
        replies,
    )
    return replies.final()
