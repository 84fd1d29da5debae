"""Call log of the engine's own POST requests, which lets the monitoring jobs use an output folder as input."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, timestamp_add

from fibershift.sinks.audit_log import mask_log_secrets
from fibershift.sinks.delivery import ReplyTable
from fibershift.sources.resources import RESOURCES, Resource
from fibershift.sources.schemas import TABLES
from fibershift.storage import BatchTable, Folder, create_parquet_writer

# The last digits of a call id encode its resource, so concurrent loads can assign ids without coordination.
ID_STEP = 100


def _parse_run_id(part: Folder) -> int:
    """Parse the run timestamp from a reply partition's name as a YYYYMMDDhhmmss integer."""
    return int("".join(re.findall("[0-9]+", part.name)[1:7]))


class CallLog(BatchTable):
    """``api_log.parquet`` in an output folder. Each part of a reply table becomes one part here, exactly once."""

    def __init__(self, out: Folder):
        super().__init__(out / "api_log.parquet", TABLES["api_log"].ddl)

    def record(self, resource: Resource, replies: ReplyTable) -> None:
        """Append POST requests that are not yet logged, including those of interrupted runs, with secrets masked."""
        logged_parts = []
        for reply_part in replies.parts():
            log_part = self.part(self.number_of(reply_part), resource.name)
            if not log_part.committed():
                last_id = (
                    self.read(logged_parts).agg(F.max("call_id")).first()[0]
                    if logged_parts
                    else None
                )
                first_id = (last_id or RESOURCES.index(resource)) + ID_STEP
                calls = self._calls(
                    replies.read([reply_part]),
                    resource,
                    _parse_run_id(reply_part),
                    first_id,
                )
                log_part.write_once(create_parquet_writer(calls))
            logged_parts.append(log_part)

    def _calls(
        self, replies: DataFrame, resource: Resource, run_id: int, first_id: int
    ) -> DataFrame:
        columns = {
            "call_id": first_id + ID_STEP * monotonically_increasing_id(),
            "run_id": lit(run_id),
            "logged_at": timestamp_add("millisecond", "latency_ms", "sent_at"),
            "resource": lit(resource.name),
            "body": col("reply"),
        }
        masked = mask_log_secrets(replies.withColumnRenamed("body", "reply"))
        return masked.withColumns(columns).select(self.schema.names)
