"""DataFrame utilities shared by the corpus operators: bounded Arrow batches, result columns and materialized stages."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from fibershift.session import truncate_lineage, overridden, get_parallelism
from fibershift.storage import Folder, resolve_output_folder

BATCH_BYTES = 4 << 20
# Without this, Spark keeps a stage's shuffle files until the plan is garbage-collected.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A single row can be several megabytes, so the writer must check its buffer size starting from the first row.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def configure_workers(spark: SparkSession) -> None:
    """Configure Python workers with small Arrow batches, no huge pages and the system allocator, unless already set.

    NumPy requests huge pages by default, which does not pay off for arrays that live for milliseconds. Arrow retains
    freed memory in its own pool, where NumPy cannot reuse it.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)
    spark.sparkContext.environment.setdefault("NUMPY_MADVISE_HUGEPAGE", "0")
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")


def sanitize_text(column: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def make_arrow_udf(
    spark: SparkSession,
    kernel_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies a kernel to each batch. ``kernel_factory`` runs once per Python worker."""
    configure_workers(spark)
    # Use a broadcast value as a cache: a worker keeps its copy between tasks and evicts it once a task no longer needs it.
    kernel_cache = spark.sparkContext.broadcast([])

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if not kernel_cache.value:
                kernel_cache.value.append(kernel_factory())
            yield kernel_cache.value[0](batch)

    # Mark as nondeterministic so Catalyst does not inline the call into every filter and projection that uses its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name(df)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and delete its upstream shuffle files."""
    with overridden(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return truncate_lineage(df.select("*"))


def store(
    df: DataFrame, partition_by: Sequence[str] = (), folder: Folder | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back.

    Unlike ``checkpoint_and_cleanup``, this gives readers column pruning, partition pruning and size statistics.
    """
    spark = df.sparkSession
    folder = folder or resolve_output_folder(spark, None)
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        folder.write_once(
            df.write.format("parquet")
            .options(**PARQUET_OPTIONS)
            .partitionBy(*partition_by)
        )
    return spark.read.schema(df.schema).parquet(folder.path).select(*df.columns)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to each group of rows with equal, non-null keys. Callers must ensure that groups are small.

    Unlike ``applyInArrow``, this transfers many groups per batch, which matters when most have only a few rows.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            key_arrays = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            group_starts = [
                0,
                *np.flatnonzero(
                    np.any([values[1:] != values[:-1] for values in key_arrays], axis=0)
                )
                + 1,
            ]
            pending = [batch[group_starts[-1] :]]
            if results := [
                result
                for start, end in itertools.pairwise(group_starts)
                if (result := kernel(batch[start:end]))
            ]:
                yield pa.concat_batches(results)
        yield from filter(None, map(kernel, pending))

    configure_workers(df.sparkSession)
    sorted_df = df.repartition(
        get_parallelism(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, *order_by)
    return sorted_df.mapInArrow(apply, schema)
