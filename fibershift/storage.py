"""Write-once output folders that are valid only once committed.

This module never deletes or overwrites data. A folder is committed by the ``_SUCCESS`` marker that Spark writes last,
so an interrupted job can be safely rerun: it skips committed folders and rewrites the rest.
"""

from __future__ import annotations

import itertools
import threading
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import LongType, StructField, StructType

from fibershift.session import map_concurrently, get_checkpoint_dir, create_small_df

COMMIT_MARKER = "_SUCCESS"
# Most stored data is JSON documents with the same structure, which the default Snappy codec compresses poorly.
PARQUET_CODEC = "zstd"
PARQUET_CODEC_LEVEL = 9
# Concurrent loads may try to write the same small file.
_SMALL_WRITE_LOCK = threading.Lock()


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for compact Parquet. Writer version 2 delta-encodes ids, timestamps and strings."""
    options = {
        "parquet.writer.version": "v2",
        "parquet.compression.codec.zstd.level": PARQUET_CODEC_LEVEL,
    }
    return df.write.format("parquet").options(compression=PARQUET_CODEC, **options)


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system available to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def full_path(self) -> str:
        """Return the normalized, fully qualified path, including the scheme."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toString()

    def is_file(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.isFile(hadoop_path)

    def committed(self) -> bool:
        return (self / COMMIT_MARKER).exists()

    def children(self, prefix: str) -> list[Folder]:
        """List the entries whose names start with ``prefix``, sorted by name."""
        fs, hadoop_path = self._locate()
        if not fs.exists(hadoop_path):
            return []
        names = sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return [self / name for name in names if name.startswith(prefix)]

    def claim(self) -> bool:
        """Prepare the folder for writing and return True, or return False if it is already committed.

        Partial output from an interrupted attempt is moved to a sibling folder whose name readers ignore.
        """
        if self.exists():
            if self.committed():
                return False
            if self.is_file():
                raise FileExistsError(f"{self.path} is a file that no job wrote.")
            self._set_aside()
        return True

    def write_once(self, writer: DataFrameWriter) -> bool:
        """Save ``writer`` to this folder unless it is already committed. Return whether a write occurred."""
        if should_write := self.claim():
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).save(self.path)
        return should_write

    def write_text(self, name: str, text: str) -> None:
        """Write one small file and commit the folder, unless it is already committed. Does not run a Spark job."""
        with _SMALL_WRITE_LOCK:
            if self.claim():
                for file_name, content in ((name, text), (COMMIT_MARKER, "")):
                    fs, hadoop_path = (self / file_name)._locate()
                    with closing(fs.create(hadoop_path)) as stream:
                        stream.write(content.encode())

    def _set_aside(self) -> None:
        fs, hadoop_path = self._locate()
        parent = Folder(self.spark, self.full_path().rpartition("/")[0])
        _, quarantine_path = (
            parent / f"_incomplete-{self.name.replace('=', '-')}-{uuid.uuid4().hex}"
        )._locate()
        if not fs.rename(hadoop_path, quarantine_path):
            raise OSError(f"Could not set aside the incomplete folder {self.path}")

    def store(
        self,
        df_or_factory: DataFrame | Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a Parquet table once and read it back. A factory is not called if the folder is already committed."""
        if self.committed() and callable(df_or_factory):
            return self.spark.read.parquet(self.path)
        df = df_or_factory() if callable(df_or_factory) else df_or_factory
        self.write_once(create_parquet_writer(df).partitionBy(*partition_by))
        return self.spark.read.schema(df.schema).parquet(self.path)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return ``out_dir`` as a folder, defaulting to a unique path under the cluster's shared checkpoint directory."""
    if out_dir is not None:
        return Folder(spark, str(out_dir))
    return Folder(spark, get_checkpoint_dir(spark)) / f"fibershift-{uuid.uuid4().hex}"


class BatchTable:
    """An append-only Parquet table stored as numbered parts. Uncommitted parts are never read."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @staticmethod
    def number_of(part: Folder) -> int:
        return int(part.name.removeprefix("part=").partition("-")[0])

    def part(self, number: int, tag: str = "") -> Folder:
        return self.folder / f"part={number:09d}{'-' if tag else ''}{tag}"

    def parts(self) -> list[Folder]:
        """List the committed parts, oldest first."""
        return [part for part in self.folder.children("part=") if part.committed()]

    def next_number(self) -> int:
        return max(map(self.number_of, self.parts()), default=-1) + 1

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Commit ``df`` as the next part and return that part's rows."""
        return self.part(self.next_number()).store(df, partition_by)

    def read(self, parts: Sequence[Folder] | None = None) -> DataFrame:
        """Read the given parts, or all committed parts by default."""
        spark = self.folder.spark
        paths = [part.path for part in (self.parts() if parts is None else parts)]
        if not paths:
            return create_small_df(spark, [], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(self.schema.names)

    def newest(self, required: bool = False) -> DataFrame:
        """Read only the latest part, for tables where each part is a full version."""
        parts = self.parts()[-1:]
        if required and not parts:
            raise FileNotFoundError(
                f"Nothing has been saved in {self.folder.path} yet."
            )
        return self.read(parts)


def publish_version(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new version under ``folder`` and return it. Earlier versions remain readable."""
    return BatchTable(folder, df.schema).append(df, partition_by).select(*df.columns)


class UpsertTable:
    """A merge-on-read table in which each batch replaces all existing rows for the keys it contains.

    A batch is normally stored as a delta, and readers take the latest batch for each key. Every ``full_every``-th
    batch is compacted into a full snapshot instead, which bounds the number of parts to read. Subclasses can
    override ``combine`` to merge a key's batches differently.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        full_every: int = 16,
    ):
        self.batches = BatchTable(
            folder, StructType([*schema.fields, StructField("batch_no", LongType())])
        )
        self.keys = keys
        self.full_every = full_every

    def holds(self, batch_no: int) -> bool:
        return self.batches.part(batch_no).committed()

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Commit one batch. Batches are numbered sequentially from 0, and replaying a committed batch is a no-op."""
        df = df.withColumn("batch_no", lit(batch_no).cast("long"))
        if batch_no % self.full_every == 0 and (live_parts := self._live_parts()):
            df = self.combine(df.unionByName(self.batches.read(live_parts)))
        self.batches.part(batch_no).write_once(df.write.format("parquet"))

    def catch_up(
        self, batch_count: int, build_batch: Callable[[int], DataFrame]
    ) -> None:
        """Backfill any missing batches below ``batch_count``, writing the deltas between full snapshots concurrently.

        A batch becomes visible only once all earlier batches are committed, so an interruption leaves the table
        consistent as of some batch.
        """
        missing_batches = [
            batch_no for batch_no in range(batch_count) if not self.holds(batch_no)
        ]
        for _, batch_group in itertools.groupby(
            missing_batches, lambda n: (n // self.full_every, n % self.full_every > 0)
        ):
            map_concurrently(
                self.batches.folder.spark,
                lambda n: self.upsert(build_batch(n), n),
                batch_group,
            )

    def changed_in(self, batch_no: int) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        return (
            self.batches.read([self.batches.part(batch_no)])
            .filter(col("batch_no") == batch_no)
            .drop("batch_no")
        )

    def read(self) -> DataFrame:
        live_parts = self._live_parts()
        df = self.batches.read(live_parts)
        return (self.combine(df) if len(live_parts) > 1 else df).drop("batch_no")

    def _live_parts(self) -> list[Folder]:
        """Return the latest full snapshot and the contiguous committed deltas that follow it."""
        batch_numbers = [
            BatchTable.number_of(part) for part in self.batches.folder.children("part=")
        ]
        snapshot_no = next(
            (
                n
                for n in reversed(batch_numbers)
                if n % self.full_every == 0 and self.holds(n)
            ),
            0,
        )
        return [
            self.batches.part(n)
            for n in itertools.takewhile(self.holds, itertools.count(snapshot_no))
        ]

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches, keeping those with the highest ``batch_no`` for each key."""
        recency_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch_no"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
