"""Incremental reply commits from running sender tasks.

Spark commits a task's output only when the task finishes, and a sender task may run for hours. These tasks therefore
write complete Parquet files directly to the table's folder, each under a hidden name that is then renamed.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext

from fibershift.storage import PARQUET_CODEC, PARQUET_CODEC_LEVEL

logger = logging.getLogger(__name__)

MAX_BUFFERED_BYTES = 32 << 20
COMPRESSION_OPTIONS = {
    "compression": PARQUET_CODEC,
    "compression_level": PARQUET_CODEC_LEVEL,
}


@dataclass(frozen=True)
class Journal:
    """A reply folder that executors access through a PyArrow file system."""

    files: fs.FileSystem
    folder: str

    @classmethod
    def at(cls, location: str) -> Journal | None:
        """Return the journal for a Hadoop-style URI, or None if PyArrow cannot open its file system."""
        if location.startswith("file:"):
            return cls(fs.LocalFileSystem(), location.removeprefix("file:"))
        try:
            return cls(*fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location)))
        except (pa.ArrowException, OSError) as exc:
            logger.warning(
                "Replies are committed only at the end, as PyArrow cannot open %s: %s",
                location,
                exc,
            )
            return None

    @staticmethod
    def _own_prefix() -> str:
        return f"task-{TaskContext.get().partitionId():05d}-"

    def unanswered(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield this task's requests, skipping those whose replies were committed by an earlier task attempt."""
        committed_counts = Counter()
        for file_info in self.files.get_file_info(
            fs.FileSelector(self.folder, allow_not_found=True)
        ):
            if file_info.base_name.startswith(self._own_prefix()):
                with pq.ParquetFile(
                    file_info.path, filesystem=self.files
                ) as reply_file:
                    committed_counts.update(
                        reply_file.read(["doc_key"])["doc_key"].to_pylist()
                    )

        def is_pending(key: str) -> bool:
            if not committed_counts[key]:
                return True
            committed_counts[key] -= 1
            return False

        for batch in batches:
            yield (
                batch.filter([is_pending(key) for key in batch["doc_key"].to_pylist()])
                if committed_counts
                else batch
            )

    def commit(
        self, batches: Iterator[pa.RecordBatch], rows_per_commit: int
    ) -> Iterator[pa.RecordBatch]:
        """Commit a file whenever the buffer reaches ``rows_per_commit`` or the byte limit, then yield the remainder."""
        buffer = []
        for batch in batches:
            buffer.append(batch)
            replies = pa.Table.from_batches(buffer)
            if len(replies) >= rows_per_commit or replies.nbytes >= MAX_BUFFERED_BYTES:
                filename = f"{self._own_prefix()}{uuid.uuid4().hex}.parquet"
                pq.write_table(
                    replies,
                    f"{self.folder}/_{filename}",
                    filesystem=self.files,
                    **COMPRESSION_OPTIONS,
                )
                self.files.move(
                    f"{self.folder}/_{filename}", f"{self.folder}/{filename}"
                )
                buffer = []
        yield from buffer
