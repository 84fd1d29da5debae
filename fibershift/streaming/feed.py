"""Checkpointed Structured Streaming ingestion of a table's Parquet files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fibershift.session import overridden, get_parallelism
from fibershift.sources.inventory import Inventory
from fibershift.sources.schemas import TABLES
from fibershift.storage import Folder, UpsertTable

# Late rows must never be dropped, so there is no watermark and state is retained for the whole migration.
# RocksDB keeps that state on disk rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """Micro-batch size and trigger settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        every: Processing-time trigger interval, such as ``"1 minute"``. If unset, the query stops after processing
            the available files and resumes from its checkpoint when restarted with the same output folder.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def read(self, inventory: Inventory, table_name: str) -> DataFrame:
        location = inventory.location(table_name)
        if location.is_file():
            # The streaming file source only accepts a single file as a glob pattern.
            location = inventory.folder / f"{{{location.name}}}"
        reader = inventory.spark.readStream.schema(TABLES[table_name].ddl)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(location.path)

    def run(self, writer: DataStreamWriter, checkpoint_dir: Folder) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_parallelism(checkpoint_dir.spark))
        }
        with overridden(checkpoint_dir.spark, ROCKSDB_STATE_STORE_CONF | shuffle_conf):
            query = (
                writer.option("checkpointLocation", checkpoint_dir.path)
                .trigger(**trigger)
                .start()
            )
        query.awaitTermination()

    def upsert(
        self,
        aggregated_df: DataFrame,
        table: UpsertTable,
        checkpoint_dir: Folder,
        after_batch: Callable[[int], None] | None = None,
    ) -> None:
        """Upsert a streaming aggregate's updated rows into ``table``, then call ``after_batch`` with each batch ID."""

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            if table.holds(batch_id):
                # Replayed after a restart: the rows are already written, but state only advances if the batch runs.
                updates_df.write.format("noop").mode("append").save()
            else:
                table.upsert(updates_df, batch_id)
            if after_batch is not None:
                after_batch(batch_id)

        self.run(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            checkpoint_dir,
        )
