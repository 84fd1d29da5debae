"""Tokenize texts into word arrays and pack corpora into blocks of those arrays.

Words are delimited by ASCII whitespace (space and U+0009 to U+000D). Words and n-grams are identified by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from fibershift.llm.frames import (
    configure_workers,
    checkpoint_and_cleanup,
    sanitize_text,
)
from fibershift.llm.tallies import compress_array, decompress_array

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_BYTES = 7 << 20
# Low bits of a document ID that hold its index within the input partition. The high bits hold the partition ID.
DOCUMENT_BITS = 33


class TokenizedBatch(NamedTuple):
    """A dictionary-encoded batch of texts: the vocabulary, each word's vocabulary index, and word counts per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedBatch:
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.value_lengths().fill_null(0).to_numpy(),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a fixed pseudo-random permutation of the 64-bit integers to each hash."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram after appending one word."""
    extended = mix_hashes(ngram_hashes)
    extended += word_hashes
    return extended


class DocumentBlock(NamedTuple):
    """A few megabytes of tokenized, ASCII-lowercased documents with consecutive IDs starting at ``number``."""

    number: int
    keys: pa.Array
    hashes: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> DocumentBlock:
        arrays = (
            decompress_array(row[name][0].as_py())
            for name in ("hashes", "codes", "lengths")
        )
        return cls(row["block"][0].as_py(), row["keys"][0].values, *arrays)


def _build_block_row(block_id: int, documents: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, codes, lengths = split_words(pc.ascii_lower(documents["text"]))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Assign the smallest codes to the most frequent words to improve compression.
    by_frequency = np.argsort(-np.bincount(codes, minlength=len(hashes)))
    return pa.record_batch(
        {
            "block": [block_id],
            "marked": documents["marked"][:1],
            "keys": pa.ListArray.from_arrays([0, len(documents)], documents["key"]),
            "hashes": [compress_array(hashes[by_frequency])],
            "codes": [compress_array(np.argsort(by_frequency).astype(np.int32)[codes])],
            "lengths": [compress_array(lengths)],
            "size": [len(codes) + len(lengths)],
        }
    )


def _rebatch_documents(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into batches of about ``block_bytes``, keeping marked and unmarked documents separate."""
    buffers = {False: [], True: []}
    for batch in batches:
        for mark, parts in buffers.items():
            if part := batch.filter(pc.equal(batch["marked"], mark)):
                parts.append(part)
            if sum(part.nbytes for part in parts) >= block_bytes:
                yield pa.concat_batches(parts)
                parts.clear()
    yield from map(pa.concat_batches, filter(None, buffers.values()))


def build_word_blocks(
    docs: DataFrame,
    key: Column | str,
    text: str = "text",
    mark: Column | bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize a corpus once and checkpoint it as one row per ``DocumentBlock``, retaining each document's ``key``.

    Documents for which ``mark`` is true go into separate blocks, flagged by the ``marked`` column. Block IDs are
    unique only within a single call.

    A task needs about 20 times ``block_bytes`` of memory to process a block. If executors have memory to spare,
    larger blocks produce fewer, larger rows in downstream shuffles.
    """

    def build_partition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << DOCUMENT_BITS
        for documents in _rebatch_documents(batches, block_bytes):
            yield _build_block_row(block_id, documents)
            block_id += len(documents)

    configure_workers(docs.sparkSession)
    rows = docs.select(key, sanitize_text(text), lit(mark).eqNullSafe(True)).toDF(
        "key", "text", "marked"
    )
    keys_type = f"array<{rows.schema['key'].dataType.simpleString()}>"
    schema = f"block bigint, marked boolean, keys {keys_type}, hashes binary, codes binary, lengths binary, size bigint"
    return checkpoint_and_cleanup(rows.mapInArrow(build_partition_blocks, schema))
