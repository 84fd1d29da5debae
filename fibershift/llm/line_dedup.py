"""Cross-document line deduplication in pure Spark SQL, using an LSM-style index of sorted runs.

Texts are split on ``\\n``. A line's key is the line with surrounding whitespace trimmed and A-Z lower-cased. The
first document containing a key is its owner and keeps all its lines with that key; other documents drop them.

The index stores each key's hash once, with its owner. Each batch anti-joins its hashes against the existing runs and
writes the remainder as a new level-0 run. Whenever a level has ``fanout`` runs, they are compacted into one run at
the next level, so a batch is joined with a logarithmic number of runs. Runs are bucketed and sorted by hash, so each
anti-join is a sort-merge join that neither shuffles nor sorts the run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    char_length,
    coalesce,
    col,
    collect_set,
    decode,
    explode,
    get,
    lit,
    lower,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from fibershift.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    checkpoint_and_cleanup,
    store,
    temp_column_name,
    sanitize_text,
)
from fibershift.llm.words import WHITE_SPACE
from fibershift.session import overridden, get_parallelism
from fibershift.storage import Folder, resolve_output_folder

MIN_KEY_LENGTH = 10
HASH_BYTES = 16
MERGE_JOIN_CONF = {
    **SHUFFLE_CLEANUP_CONF,
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # A bucket is sorted only if it is a single file, but Spark would treat a union of runs as already partitioned.
    "spark.sql.unionOutputPartitioning": "false",
    # A broadcast join with a small run would be pushed below the aggregate that deduplicates frequent lines.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _key_hash(trimmed_line: Column) -> Column:
    """Hash a line, ignoring the case of A-Z only.

    ``translate`` would be more direct, but is ten times slower. When UTF-8 bytes are decoded as Latin-1, the only
    upper-case letters are A-Z and the lead bytes of two-byte characters. After lower-casing, those still differ from
    all other lead bytes in their number of continuation bytes, so no extra collisions are introduced.
    """
    case_folded = lower(decode(trimmed_line.cast("binary"), "ISO-8859-1"))
    return unhex(substring(sha2(case_folded, 256), 1, 2 * HASH_BYTES))


def _row_fingerprint(key: str, text: str) -> Column:
    """Build a fingerprint that distinguishes rows with the same key but different text."""
    return struct(col(key).cast("long").alias("owner"), xxhash64(text).alias("version"))


def _line_hashes(docs: DataFrame, key: str, text: str, min_length: int) -> DataFrame:
    texts = docs.select(
        _row_fingerprint(key, text).alias("doc"), sanitize_text(text).alias("text")
    )
    lines = texts.select(
        "doc.*", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed_line = btrim("line", lit(WHITE_SPACE))
    eligible_lines = lines.filter(
        char_length(substring(trimmed_line, 1, min_length)) == min_length
    )
    return eligible_lines.select(
        "owner", "version", "position", _key_hash(trimmed_line).alias("hash")
    )


def _remove_duplicate_lines(
    docs: DataFrame, key: str, text: str, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    # Including the document in the join key avoids skew from a line that occurs in, say, a third of the corpus.
    is_owner = (lines["hash"] == owners["hash"]) & lines["owner"].eqNullSafe(
        owners["owner"]
    )
    duplicates_by_doc = lines.join(owners, is_owner, "left_anti").groupBy(
        struct("owner", "version").alias("doc")
    )
    temp_col = temp_column_name(docs)
    with overridden(docs.sparkSession, MERGE_JOIN_CONF):
        dropped_df = checkpoint_and_cleanup(
            duplicates_by_doc.agg(collect_set("position").alias("dropped")).select(
                struct("*").alias(temp_col)
            )
        )
    joined = docs.join(
        dropped_df.hint("shuffle_hash"),
        _row_fingerprint(key, text) == col(temp_col)["doc"],
        "left",
    )

    dropped = coalesce(col(temp_col)["dropped"], array()).alias("dropped")
    split_df = joined.withColumn(
        temp_col, struct(split(sanitize_text(text), "\n").alias("lines"), dropped)
    )
    all_lines = col(temp_col)["lines"]
    dropped = col(temp_col)["dropped"]
    kept_positions = array_except(sequence(lit(0), size(all_lines) - 1), dropped)
    output_columns = {
        text: array_join(
            transform(kept_positions, lambda position: get(all_lines, position)), "\n"
        ),
        "n_lines": size(all_lines).cast("long"),
        "n_dropped": size(dropped).cast("long"),
    }
    # The explode stops Catalyst from inlining the split into the lambda, where it would run once per line.
    return (
        split_df.withColumn(temp_col, explode(array(temp_col)))
        .withColumns(output_columns)
        .drop(temp_col)
    )


class LineIndex:
    """An index of the lines in all batches so far, stored at ``path`` or in a new subfolder of the shared folder.

    Batches are numbered consecutively from 0. Adding a batch is idempotent, so an interrupted job can be restarted
    and ``dedup`` can be used in a streaming ``foreachBatch``. The number of buckets is fixed by the first batch and
    should be chosen for the expected final size of the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        buckets: int | None = None,
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError(f"fanout must be at least 2, but is {fanout}")
        root = resolve_output_folder(spark, path)
        self.spark, self.fanout = spark, fanout
        self.folder = next(
            iter(root.children("buckets-")),
            root / f"buckets-{buckets or get_parallelism(spark)}",
        )
        self.buckets = int(self.folder.name.removeprefix("buckets-"))

    @contextmanager
    def _as_table(self, run_folder: Folder) -> Iterator[str]:
        """Register a run as a table temporarily, because Spark reads bucketing metadata only from the catalog.

        The table is external, so dropping it keeps the files.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} (hash binary, owner bigint) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS LOCATION :path",
            {"path": run_folder.full_path()},
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _place(self, first_batch: int, span: int) -> Folder:
        return self.folder / f"batches-{first_batch:09d}-{first_batch + span - 1:09d}"

    def merging(self) -> AbstractContextManager:
        """Apply the Spark config for writing runs, so that a batch is shuffled once, into one partition per bucket."""
        return overridden(
            self.spark,
            {**MERGE_JOIN_CONF, "spark.sql.shuffle.partitions": str(self.buckets)},
        )

    def _write(self, run_folder: Folder, entries: DataFrame) -> None:
        if run_folder.claim():
            with self._as_table(run_folder) as table, self.merging():
                entries.repartition(self.buckets, "hash").write.insertInto(table)

    def _run(self, first_batch: int, span: int) -> DataFrame:
        """Return the run of ``span`` batches starting at ``first_batch``, compacting the level below on first use."""
        run_folder = self._place(first_batch, span)
        if not run_folder.committed():
            if span == 1:
                raise ValueError(
                    f"Batch {first_batch} has not been added to {self.folder.path}."
                )
            child_span = span // self.fanout
            child_runs = [
                self._run(start, child_span)
                for start in range(first_batch, first_batch + span, child_span)
            ]
            self._write(run_folder, reduce(DataFrame.union, child_runs))
        with self._as_table(run_folder) as table:
            return self.spark.table(table)

    def runs(self, batches: int) -> list[DataFrame]:
        """Return the minimal set of runs that covers the first ``batches`` batches, oldest and largest first."""
        runs, span = [], 1
        while batches:
            while batches % (span * self.fanout):
                batches -= span
                runs.append(self._run(batches, span))
            span *= self.fanout
        return runs[::-1]

    def unseen(self, lines: DataFrame, batch_no: int) -> DataFrame:
        """Return the hashes not found in any batch before ``batch_no``, each with its minimum owner."""
        owners = lines.groupBy("hash").agg(F.min("owner").alias("owner"))
        return reduce(
            lambda acc, run: acc.join(run.hint("merge"), "hash", "left_anti"),
            self.runs(batch_no),
            owners,
        )

    def add(self, lines: DataFrame, batch_no: int) -> None:
        self._write(self._place(batch_no, 1), self.unseen(lines, batch_no))

    def dedup(
        self,
        docs: DataFrame,
        batch_no: int,
        key: str = "doc_id",
        text: str = "text",
        min_length: int = MIN_KEY_LENGTH,
    ) -> DataFrame:
        """Index a batch and deduplicate it like ``dedup_lines``. Earlier batches take precedence regardless of key."""
        lines = store(_line_hashes(docs, key, text, min_length))
        self.add(lines, batch_no)
        return _remove_duplicate_lines(docs, key, text, lines, self._run(batch_no, 1))


def dedup_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_length: int = MIN_KEY_LENGTH,
    batches: int = 4,
) -> DataFrame:
    """Return all rows of ``docs``, removing from ``text`` any line found in a document with a smaller integer key.

    Lines shorter than ``min_length`` code points after trimming are never removed, nor are duplicates within a single
    document. Adds ``n_lines`` (before deduplication) and ``n_dropped``, replacing any existing columns with those
    names. The corpus is added to a new index in ``batches`` ascending key ranges; the number of batches does not
    affect the result.

    A null text counts as one empty line and is returned empty, as is a text whose lines are all removed. Rows with
    the same key, including duplicate rows, are treated as one document and are not deduplicated against each other.
    Null keys sort last. Texts are never truncated, other columns are unchanged, and empty input returns no rows.
    """
    numeric_key = col(key).cast("long")
    quantiles = percentile_approx(
        numeric_key, [(i + 1) / batches for i in range(batches)], 100
    )
    upper_bounds = (docs.agg(quantiles).first()[0] or [])[:-1]
    batch_col = coalesce(
        sum(((col("owner") > bound).cast("int") for bound in upper_bounds), lit(0)),
        lit(batches - 1),
    )
    lines = store(
        _line_hashes(docs, key, text, min_length).withColumn("batch", batch_col),
        ["batch"],
    )
    index = LineIndex(docs.sparkSession)
    for batch_no in range(batches):
        index.add(lines.filter(col("batch") == batch_no), batch_no)
    return _remove_duplicate_lines(
        docs, key, text, lines, reduce(DataFrame.union, index.runs(batches))
    )
