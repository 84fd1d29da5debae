"""HTTP transport that makes one call per row from the executors."""

from __future__ import annotations

import hashlib
import http.client
import logging
import math
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fibershift.sinks.journal import Journal

logger = logging.getLogger(__name__)

MIN_CALLS_PER_TASK = 500
# Repartition the requests if any partition holds at least this multiple of the average calls per task.
MAX_SKEW_FACTOR = 2
OUTCOME_SCHEMA = pa.schema(
    {
        "sent_at": pa.timestamp("us", "UTC"),
        "latency_ms": pa.int32(),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


class Request(NamedTuple):
    """An HTTP request. ``key`` identifies its record, and ``ref`` is that record's human-readable natural key."""

    method: str
    path: str
    body: str | None
    key: str
    ref: str | None = None

    def digest(self) -> str:
        """Return an idempotency key that is stable across retries, so the server can detect duplicates."""
        return hashlib.sha256(
            "\n".join([self.method, self.path, self.body or "", self.key]).encode()
        ).hexdigest()


class Reply(NamedTuple):
    """The HTTP status and response body returned by the target."""

    status: int
    body: str | None = None


# A sender makes one call and raises if it gets no reply. Each task uses its own copy.
Sender = Callable[[Request], Reply]


class Transport(Protocol):
    """Interface for executing a DataFrame of requests."""

    def exchange(self, requests: DataFrame) -> DataFrame:
        """Add ``status``, ``body`` and ``error`` to rows of ``method``, ``path``, ``request`` and ``doc_key``."""


@dataclass(frozen=True)
class RestTransport:
    """Runs a sender on the executors.

    Attributes:
        sender: Callable that makes the HTTP calls.
        concurrency: Maximum number of in-flight calls. Sets the number of tasks, each of which makes one call at
            a time. Defaults to at most one per core.
        calls_per_commit: Number of calls after which each task commits its replies. Bounds how many calls are
            repeated after an executor or job failure.
        target: Identifies the target system, so that replies from different targets are never mixed. Defaults to
            the sender's ``host``, if it has one.
    """

    sender: Sender
    concurrency: int | None = None
    calls_per_commit: int = 1_000
    target: str | None = None
    _in_use: threading.Lock = field(
        default_factory=threading.Lock, repr=False, compare=False
    )

    def turn(self) -> AbstractContextManager:
        """Return the lock that jobs hold while sending, so ``concurrency`` applies across jobs. A no-op if it is unset."""
        return self._in_use if self.concurrency else nullcontext()

    def sized_for(self, spark: SparkSession, num_calls: int) -> RestTransport:
        """Return a copy with ``concurrency``, if unset, sized to ``num_calls`` so small jobs do not use every core."""
        num_tasks = min(self.tasks(spark), math.ceil(num_calls / MIN_CALLS_PER_TASK))
        return replace(self, concurrency=self.concurrency or num_tasks)

    def can_keep_shares(
        self, spark: SparkSession, num_calls: int, max_partition_rows: int
    ) -> bool:
        """Return whether repartitioning can be skipped: ``concurrency`` is unset and the partitions keep all cores busy."""
        calls_per_task = num_calls / self.tasks(spark)
        return (
            not self.concurrency
            and calls_per_task >= MIN_CALLS_PER_TASK
            and max_partition_rows < MAX_SKEW_FACTOR * calls_per_task
        )

    def tasks(self, spark: SparkSession) -> int:
        return self.concurrency or spark.sparkContext.defaultParallelism

    def target_name(self) -> str:
        return self.target or getattr(self.sender, "host", "unnamed")

    def exchange(
        self,
        requests: DataFrame,
        journal: Journal | None = None,
        pre_partitioned: bool = False,
    ) -> DataFrame:
        """Send the requests lazily. Every action on the result repeats the calls, so write it once and read it back.

        With a ``journal``, the result contains only the replies that the tasks have not committed to it. If
        ``pre_partitioned``, requests are not shuffled, and each partition must hold the same rows when recomputed.
        """
        spark = requests.sparkSession
        sender = self.sender
        batch_size = self.calls_per_commit
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            logger.warning(
                "spark.speculation is on: slow tasks will repeat their calls to the target."
            )
        request_cols = [
            name
            for name in ("method", "path", "request", "doc_key", "ref")
            if name in requests.columns
        ]

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (
                full_batch.slice(start, batch_size)
                for full_batch in batches
                for start in range(0, len(full_batch), batch_size)
            ):
                column_values = (batch[name].to_pylist() for name in request_cols)
                outcomes = pa.array(
                    [try_send(sender, Request(*row)) for row in zip(*column_values)],
                    pa.struct(OUTCOME_SCHEMA),
                )
                yield pa.record_batch(
                    [*batch.columns, *outcomes.flatten()],
                    [*batch.schema.names, *OUTCOME_SCHEMA.names],
                )

        def send_and_commit(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return journal.commit(send_batches(journal.unanswered(batches)), batch_size)

        schema = StructType([*requests.schema, *from_arrow_schema(OUTCOME_SCHEMA)])
        # Hash-partition by key so that a retried task receives the same requests.
        partitioned = (
            requests
            if pre_partitioned
            else requests.repartition(self.tasks(spark), "doc_key")
        )
        return partitioned.mapInArrow(
            send_and_commit if journal else send_batches, schema
        )


def try_send(sender: Sender, request: Request) -> tuple:
    """Send one request and return an ``OUTCOME_SCHEMA`` row. Exceptions go in ``error`` and do not fail the task."""
    start_ns = time.time_ns()
    try:
        (status, body), error = sender(request), None
    except Exception as exc:
        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
    return (
        start_ns // 1_000,
        (time.time_ns() - start_ns) // 1_000_000,
        status,
        body,
        error,
    )


@dataclass
class HttpsSender:
    """Sends requests to a live target over one keep-alive connection per task, with certificate verification."""

    host: str
    token: str = field(repr=False)
    timeout: float = 60.0
    connect: Callable[..., http.client.HTTPConnection] = http.client.HTTPSConnection
    _connection: http.client.HTTPConnection | None = field(
        default=None, init=False, repr=False
    )

    def __call__(self, request: Request) -> Reply:
        headers = {
            "Accept": "*/*",
            "Content-Type": "application/json",
            "Authorization": self.token,
        }
        if request.method == "POST":
            headers["Idempotency-Key"] = request.digest()
        # Cache the connection only after a complete round trip, so a broken one is never reused.
        connection, self._connection = (
            self._connection or self.connect(self.host, timeout=self.timeout),
            None,
        )
        try:
            connection.request(
                request.method,
                f"/api/{request.path}",
                request.body and request.body.encode(),
                headers,
            )
            response = connection.getresponse()
            reply = Reply(response.status, response.read().decode("utf-8", "replace"))
        except (OSError, http.client.HTTPException):
            connection.close()
            raise
        self._connection = connection
        return reply
