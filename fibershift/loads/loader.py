"""Steps shared by all loads: stage the documents, post those that are ready, and log every outcome."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from fibershift.functions.columns import first_matching_label
from fibershift.functions.documents import document
from fibershift.operators.filters import split_by_condition
from fibershift.operators.projects import NO_PROJECT_WARNING
from fibershift.plans.calls import is_accepted
from fibershift.run import Run
from fibershift.session import map_concurrently, run_concurrently
from fibershift.sinks.audit_log import PROJECT_SECTION, RunLog
from fibershift.sinks.call_log import CallLog
from fibershift.sinks.delivery import (
    PAYLOAD_COLUMNS,
    ReplyTable,
    outcome,
    sink_challenge_retry,
    sink_rest,
    undelivered,
)
from fibershift.sinks.rehearsal import build_dry_run_transport
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import Resource
from fibershift.storage import resolve_output_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSpec:
    """Load definition for one document type: its target resource and the function that builds its outbox."""

    resource: Resource
    outbox: Callable[[Inventory, Run], DataFrame]
    answers_challenges: bool = False


def build_outbox(
    payloads: DataFrame,
    columns: Sequence[str],
    hold_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select ``columns`` and the payload columns, and add ``hold_reason``.

    ``hold_reason`` is the label of the first match in ``hold_conditions``, or null if the row is ready to send.
    """
    reason = (
        first_matching_label(hold_conditions) if hold_conditions else document(None)
    )
    return payloads.select(*columns, *PAYLOAD_COLUMNS, reason.alias("hold_reason"))


def is_ready() -> Column:
    """Return whether an outbox row is ready to send."""
    return col("hold_reason").isNull()


def _get_mac_list_label(macs: str | DataFrame | None) -> str:
    """Return a hash-based label suffix that distinguishes runs differing only in their MAC list."""
    if isinstance(macs, DataFrame):
        macs = str(
            macs.toDF("mac").distinct().agg(bit_xor(xxhash64("mac"))).first()[0] or ""
        )
    return f"_list{hashlib.sha256(macs.encode()).hexdigest()[:12]}" if macs else ""


def _warn_if_undelivered(ready: DataFrame, path: str, replies: ReplyTable) -> None:
    if not replies.read().filter(~is_accepted()).isEmpty() and (
        undelivered_count := undelivered(ready, path, replies).count()
    ):
        logger.warning(
            "%s has not accepted %d document(s). Running the load again posts only those.",
            path,
            undelivered_count,
        )


class Loader:
    """Runs loads and writes their results to one output folder.

    ``outbox/<collection>/<run>`` stages a run's documents and is built once; ``quarantine/<collection>/<run>`` stores
    the held documents, if any. ``replies/<collection>`` persists across runs and determines what is still pending.
    ``logs/log-<stamp>`` records the outcome of every document. A run configured with a transport also records its
    posts in ``api_log.parquet``.
    """

    def __init__(self, inventory: Inventory, run: Run, label_suffix: str = ""):
        self.inventory = inventory
        self.run = run
        self.out = resolve_output_folder(inventory.spark, run.out_dir)
        self.label = run.label + _get_mac_list_label(run.macs) + label_suffix
        self.transport = run.transport or build_dry_run_transport()
        self.log = RunLog(self.out, run.time)

    def replies(self, resource: Resource) -> ReplyTable:
        return ReplyTable(self.out, resource.name, self.label)

    def has_project(self) -> bool:
        """Return whether there is a project to load into, logging a warning if not."""
        if self.inventory.project_id is None:
            self.log.warn("load", f"{NO_PROJECT_WARNING} Nothing was loaded.")
        return self.inventory.project_id is not None

    def execute(self, *loads: LoadSpec) -> list[DataFrame]:
        """Run the loads and return their outboxes. All outboxes are staged before anything is sent.

        If there is no working project, nothing is staged or sent and the outboxes are empty.
        """
        if not self.has_project():
            return [load.outbox(self.inventory, self.run).limit(0) for load in loads]
        self.replies(loads[0].resource).reserve_for(self.transport.target_name())
        outboxes = map_concurrently(self.inventory.spark, self._stage, loads)
        self.log.note(PROJECT_SECTION, "load", **self.inventory.project)
        tasks = []
        for load, outbox in zip(loads, outboxes):
            ready, held = split_by_condition(outbox, is_ready())
            tasks += [
                partial(self._deliver, load, ready),
                partial(self._hold_back, load.resource, held),
            ]
        run_concurrently(self.inventory.spark, *tasks)
        return outboxes

    def _stage(self, load: LoadSpec) -> DataFrame:
        folder = self.out / "outbox" / load.resource.name / self.label
        return folder.store(lambda: load.outbox(self.inventory, self.run))

    def _deliver(self, load: LoadSpec, ready: DataFrame) -> None:
        path = load.resource.path(self.inventory.project_id)
        replies = self.replies(load.resource)
        pending = (
            ready
            if self.run.retry
            else ready.join(replies.read(replies.own_parts()), "doc_key", "left_anti")
        )
        with self.transport.turn():
            sink_rest(pending, path, self.transport, replies, from_files=True)
            if load.answers_challenges:
                sink_challenge_retry(path, self.transport, replies)
        log_writers = [self._log_replies] + (
            [CallLog(self.out).record] if self.run.transport else []
        )
        tasks = (
            partial(write_log, load.resource, replies) for write_log in log_writers
        )
        run_concurrently(
            self.inventory.spark,
            *tasks,
            partial(_warn_if_undelivered, ready, path, replies),
        )

    def _log_replies(self, resource: Resource, replies: ReplyTable) -> None:
        reply_columns = (
            outcome().alias("outcome"),
            "status",
            col("body").alias("reply"),
            "error",
        )
        for part in replies.own_parts():
            entries = replies.read([part]).select(*PAYLOAD_COLUMNS, *reply_columns)
            self.log.record(
                resource.section, part.name.replace("part=", "sent-"), entries
            )

    def _hold_back(self, resource: Resource, held: DataFrame) -> None:
        if not held.isEmpty():
            quarantined = (self.out / "quarantine" / resource.name / self.label).store(
                held
            )
            entries = quarantined.selectExpr(
                *PAYLOAD_COLUMNS, "'HELD' AS outcome", "hold_reason"
            )
            self.log.record(resource.section, f"held-{self.label}", entries)


def run_load(spark: SparkSession, data_dir: str, run: Run, load: LoadSpec) -> DataFrame:
    """Run one load and return its outbox, with a ``ready`` flag marking the rows that were not held."""
    (outbox,) = Loader(Inventory(spark, data_dir), run).execute(load)
    return outbox.withColumn("ready", is_ready())
