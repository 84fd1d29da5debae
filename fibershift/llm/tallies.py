"""Aggregations and lookups keyed by 64-bit hash, for tables with about as many keys as the corpus has words.

One Spark row per n-gram would produce shuffle files several times the size of the corpus. Instead, each block of
documents pre-aggregates its keys, sorts them and splits them into *cells*, one per hash range (a *shard*). Spark groups
the cells by shard, then groups the shards' results (*answers*) by block. A key appears once per block regardless of its
frequency, so there are no hot shards. ``part`` distinguishes tables that are shuffled together, such as n-grams of
different orders.

A large corpus has so many shards that a block would have very few keys in each. Its cells then go through a multi-stage
shuffle (a *route*) with progressively finer partitioning: a *relay* merges the coarse cells of several blocks and
forwards them to the next stage as if they came from a single block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from fibershift.llm.frames import configure_workers, checkpoint_and_cleanup, store
from fibershift.session import get_parallelism

CELL_SCHEMA = "block bigint, part bigint, shard bigint, size bigint, hashes binary, numbers binary"
CELL_ARROW_SCHEMA = pa.schema(
    tuple(field.replace("bigint", "int64").split()) for field in CELL_SCHEMA.split(", ")
)
KEYS_PER_SHARD = 1_000_000
# Maximum number of cells that the keys of one block or relay are split into.
FAN_OUT = 4_096

LookupResults = dict[int, np.ndarray]
# Number of shards at each shuffle stage. Blocks are partitioned for the first stage, and tables for the last.
ShuffleRoute = list[int]


def compress_array(array: np.ndarray) -> bytes:
    """Compress a numeric array, byte-shuffling it first so that unused high bytes take almost no space."""
    byte_planes = (
        np.ascontiguousarray(array)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, array.itemsize)
        .T
    )
    return array.dtype.char.encode() + zstandard.compress(
        np.ascontiguousarray(byte_planes).reshape(-1), 1
    )


def decompress_array(compressed: bytes) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a flat array."""
    dtype = np.dtype(chr(compressed[0]))
    byte_planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.stack(byte_planes, axis=1).reshape(-1).view(dtype)


def split_into_cells(
    block: int | None,
    part: int,
    n_shards: int,
    keys: np.ndarray,
    numbers: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Partition sorted distinct keys into one cell per shard. ``numbers`` optionally holds a value or row per key."""
    shard_ids = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=np.uint64(n_shards))).tolist()
    cells = [
        {
            "block": block,
            "part": part,
            "shard": int(shard_ids[start]),
            "size": end - start,
            "hashes": compress_array(np.diff(keys[start:end], prepend=np.uint64(0))),
            "numbers": None if numbers is None else compress_array(numbers[start:end]),
        }
        for start, end in zip(starts, [*starts[1:], len(keys)])
    ]
    return pa.RecordBatch.from_pylist(cells, CELL_ARROW_SCHEMA)


def keys_of(cell: dict) -> np.ndarray:
    return np.cumsum(decompress_array(cell["hashes"]))


def numbers_of(cell: dict) -> np.ndarray:
    return decompress_array(cell["numbers"]).reshape(cell["size"], -1)


def _build_result_cell(cell: dict, numbers: np.ndarray) -> dict:
    """Build a result cell containing only values, since the requesting block already has the keys."""
    return cell | {"hashes": None, "numbers": compress_array(numbers)}


def _concat_by_shard(answers: pa.Table) -> np.ndarray:
    return np.concatenate(
        [numbers_of(cell) for cell in answers.sort_by("shard").to_pylist()]
    )


class _MergedKeys:
    """The deduplicated keys of a group of cells."""

    def __init__(self, cells: pa.Table):
        self.cells = cells.sort_by("block").to_pylist()
        self.part = cells["part"][0].as_py()
        self.keys, self.places = np.unique(
            np.concatenate(list(map(keys_of, self.cells))), return_inverse=True
        )

    def sums(self) -> np.ndarray | None:
        if self.cells[0]["numbers"] is None:
            return None
        values = np.concatenate(list(map(numbers_of, self.cells)))
        return np.column_stack(
            [np.bincount(self.places, column) for column in values.T]
        ).astype(values.dtype)

    def answers(self, numbers: np.ndarray) -> list[dict]:
        """Build a result cell for each input cell, given one row of ``numbers`` per distinct key."""
        values_per_cell = np.split(
            numbers[self.places], np.cumsum([cell["size"] for cell in self.cells])
        )
        return list(map(_build_result_cell, self.cells, values_per_cell))


def plan_shuffle_route(*dfs: DataFrame) -> ShuffleRoute:
    """Plan shuffle stages so that no shard gets much more than ``KEYS_PER_SHARD`` keys from any block or cell table."""
    max_keys = max(df.agg(F.sum("size")).first()[0] or 0 for df in dfs)
    route = [
        max(math.ceil(max_keys / KEYS_PER_SHARD), get_parallelism(dfs[0].sparkSession))
    ]
    while route[0] > FAN_OUT:
        route.insert(0, math.ceil(route[0] / FAN_OUT))
    return route


def _relay_cells(
    cells: DataFrame, route: ShuffleRoute
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the cells for the second shuffle stage and a function that maps their results back to ``cells``."""

    def merge_and_reshard(group: pa.Table) -> pa.Table:
        merged = _MergedKeys(group)
        return pa.table(
            split_into_cells(
                group["relay"][0].as_py(),
                merged.part,
                route[1],
                merged.keys,
                merged.sums(),
            )
        )

    def split_results(group: pa.Table, answers: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _MergedKeys(group).answers(_concat_by_shard(answers)), CELL_ARROW_SCHEMA
        )

    def map_results_back(answers: DataFrame) -> DataFrame:
        return checkpoint_and_cleanup(
            cells_by_relay.cogroup(answers.groupBy("part", "block")).applyInArrow(
                split_results, CELL_SCHEMA
            )
        )

    relays_per_shard = math.ceil(route[-1] / route[0])
    relay_id = col("shard") * relays_per_shard + pmod(
        xxhash64("block"), relays_per_shard
    )
    cells_by_relay = checkpoint_and_cleanup(
        cells.withColumn("relay", relay_id)
    ).groupBy("part", "relay")
    return cells_by_relay.applyInArrow(merge_and_reshard, CELL_SCHEMA), map_results_back


def map_rows(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to one row (a block or cell) at a time."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from func(batch.slice(row_index, 1))

    configure_workers(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


class KeyAggregates(NamedTuple):
    """Per-key sums, both as a ``table`` with one cell per part and shard and as per-block results (``answers``)."""

    table: DataFrame
    answers: DataFrame


def aggregate_by_key(
    cells: DataFrame,
    route: ShuffleRoute,
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
    table: bool = True,
    answers: bool = True,
) -> KeyAggregates:
    """Sum each key's values across all blocks and apply ``finalize`` to the sums. Either output can be disabled."""
    if len(route) > 1:
        relayed_df, map_results_back = _relay_cells(cells, route)
        aggregates = aggregate_by_key(relayed_df, route[1:], finalize, table, answers)
        return (
            KeyAggregates(aggregates.table, map_results_back(aggregates.answers))
            if answers
            else aggregates
        )

    def aggregate_shard(group: pa.Table) -> pa.Table:
        merged = _MergedKeys(group)
        sums = finalize(merged.sums())
        table_cells = (
            split_into_cells(None, merged.part, route[0], merged.keys, sums).to_pylist()
            if table
            else []
        )
        return pa.Table.from_pylist(
            table_cells + (merged.answers(sums) if answers else []), CELL_ARROW_SCHEMA
        )

    aggregated_df = cells.groupBy("part", "shard").applyInArrow(
        aggregate_shard, CELL_SCHEMA
    )
    stored_df = store(
        aggregated_df.withColumn("answer", col("block").isNotNull()), ["answer", "part"]
    )
    return KeyAggregates(
        stored_df.filter("NOT answer").drop("answer"),
        stored_df.filter("answer").drop("answer"),
    )


def look_up_keys(
    table: DataFrame, requests: DataFrame, route: ShuffleRoute, default: np.ndarray
) -> DataFrame:
    """Look up the keys of each request cell in an aggregated table. Missing keys get the ``default`` row."""
    if len(route) > 1:
        relayed_df, map_results_back = _relay_cells(requests, route)
        return map_results_back(look_up_keys(table, relayed_df, route[1:], default))

    def reshard(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        (cell,) = row.to_pylist()
        yield split_into_cells(
            None, cell["part"], route[0], keys_of(cell), numbers_of(cell)
        )

    def look_up_in_shard(table_cells: pa.Table, request_cells: pa.Table) -> pa.Table:
        chunks = sorted(
            ((keys_of(cell), numbers_of(cell)) for cell in table_cells.to_pylist()),
            key=lambda chunk: chunk[0][0],
        )
        keys = np.concatenate([*(keys for keys, _ in chunks), [np.uint64(2**64 - 1)]])
        values = np.concatenate([*(values for _, values in chunks), [default]])
        results = []
        for cell in request_cells.to_pylist():
            indices = np.searchsorted(keys, requested_keys := keys_of(cell))
            results.append(
                _build_result_cell(
                    cell, values[np.where(keys[indices] == requested_keys, indices, -1)]
                )
            )
        return pa.Table.from_pylist(results, CELL_ARROW_SCHEMA)

    table_by_shard = map_rows(table, reshard, CELL_SCHEMA).groupBy("part", "shard")
    return checkpoint_and_cleanup(
        table_by_shard.cogroup(requests.groupBy("part", "shard")).applyInArrow(
            look_up_in_shard, CELL_SCHEMA
        )
    )


def map_blocks_with_results(
    blocks: DataFrame,
    answers: DataFrame,
    func: Callable[[pa.Table, LookupResults], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its lookup results, which map each part to one row of values per requested key."""

    def map_block(block: pa.Table, cells: pa.Table) -> pa.Table:
        parts = cells["part"].unique().to_pylist()
        return pa.table(
            func(
                block,
                {
                    part: _concat_by_shard(cells.filter(pc.equal(cells["part"], part)))
                    for part in parts
                },
            )
        )

    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(map_block, schema)
    )
