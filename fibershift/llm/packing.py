"""Pack tokenised documents into training sequences, splitting only documents longer than the sequence length.

``tokenize_into_pieces`` tokenises and splits documents, ``pack_pieces`` assigns each piece a sequence and offset, and
``assemble_sequences`` concatenates the token ids. Ids are stored in a binary column as little-endian uint32 values,
the format that trainers read.
"""

from __future__ import annotations

import itertools
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from fibershift.llm.bin_plans import Placement, plan_bins
from fibershift.llm.frames import (
    make_arrow_udf,
    checkpoint_and_cleanup,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from fibershift.llm.words import lengths_to_offsets, split_words
from fibershift.operators.ordering import number_rows
from fibershift.session import create_small_df

SEQUENCE_LENGTH = 2048
ID_BYTES = 4
MAX_CACHED_WORDS = 700_000
MAX_CACHED_LENGTH = 40
TOKENIZE_BATCH_SIZE = 2_000


class _PieceTokenizer:
    """Tokenises texts and splits each into pieces of binary-encoded token ids."""

    def __init__(self, tokenizer_json: str, capacity: int, end_id: int, by_word: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.step = capacity * ID_BYTES
        self.end = array("I", [end_id]).tobytes()
        self.by_word = by_word
        self.known: dict[str, bytes] = {}
        # The tokenizer matches special tokens and composes combining marks before lower-casing, so case affects both.
        special_tokens = [
            re.escape(token.content)
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.case_matters = "|".join(
            [r"\p{M}", *(f"(?i:{token})" for token in special_tokens)]
        )

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), TOKENIZE_BATCH_SIZE):
            batch = texts[start : start + TOKENIZE_BATCH_SIZE]
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        # Normalise case and attached punctuation, which would otherwise add about 50% more distinct words.
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(texts), "([a-z])([.,])", r"\1 \2"
        )
        is_case_sensitive = pc.match_substring_regex(texts, self.case_matters)
        vocabulary, codes, lengths = split_words(
            pc.if_else(is_case_sensitive, texts, normalized)
        )
        words = vocabulary.to_numpy(zero_copy_only=False)
        ids = list(map(self.known.get, words))
        cache_misses = [i for i, word_ids in enumerate(ids) if word_ids is None]
        for i, word_ids in zip(
            cache_misses, self._encode(words[cache_misses].tolist())
        ):
            ids[i] = word_ids
            if (
                len(self.known) < MAX_CACHED_WORDS
                and len(words[i]) <= MAX_CACHED_LENGTH
            ):
                self.known[words[i]] = word_ids
        ids_per_text = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(ids, pa.binary()).take(codes)
        )
        return pc.binary_join(ids_per_text, pa.scalar(b"")).to_pylist()

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = (
            self._encode_by_word(texts)
            if self.by_word
            else self._encode(texts.to_pylist())
        )
        terminated = (ids + self.end for ids in encoded)
        pieces = [
            [ids[start : start + self.step] for start in range(0, len(ids), self.step)]
            for ids in terminated
        ]
        return pa.array(pieces, pa.list_(pa.binary()))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each text in full, append ``end_id`` and split into pieces of ``capacity`` ids; the last may be shorter.

    Returns one row per piece: ``key``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``ids``. A null or empty text yields only the end id. Rows with null or duplicate keys are processed like any
    other. Other columns are ignored, and empty input returns no rows.

    ``by_word`` tokenises each distinct word only once, which is many times faster. It produces the same ids only for
    tokenizers that lower-case, drop whitespace and split punctuation from letters.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenize_udf = make_arrow_udf(
        docs.sparkSession,
        lambda: _PieceTokenizer(tokenizer_json, capacity, end_id, by_word),
        "array<binary>",
    )
    tokenized = docs.select(
        col(key).alias("key"), tokenize_udf(sanitize_text(text)).alias("pieces")
    )
    return tokenized.select("key", posexplode("pieces").alias("piece", "ids")).select(
        col("key").alias(key),
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, length: str = "length"
) -> DataFrame:
    """Add each row's ``sequence_id`` and ``offset`` in that sequence, replacing any existing columns with those names.

    Only the length histogram is collected and only the packing plan is broadcast; both are bounded by ``capacity``.
    Rows are numbered globally by length, and each placement in the plan covers a range of row numbers. Ties are
    broken by a hash of the row, so the output is deterministic, and duplicate rows each get their own position. Rows
    whose length is null, below 1 or above ``capacity`` cannot be packed and get nulls. Empty input returns no rows.
    """
    size = when(col(length).between(1, capacity), col(length)).otherwise(0).cast("long")
    items = checkpoint_and_cleanup(
        pieces.select(
            struct("*").alias("item"), size.alias("size"), xxhash64("*").alias("draw")
        )
    )
    histogram = dict(items.groupBy("size").count().collect())
    n_invalid = histogram.pop(0, 0)
    placements = sorted(plan_bins(histogram, capacity))
    first_rows = itertools.accumulate(
        (p.bins * p.per_bin for p in placements), initial=n_invalid + 1
    )
    schema = ", ".join(f"`{name}` bigint" for name in [*Placement._fields, "first_row"])
    plan = create_small_df(
        pieces.sparkSession,
        [(*p, first_row) for p, first_row in zip(placements, first_rows)],
        schema,
    )

    numbered = number_rows(items, ["size", "draw"])
    row_index = numbered["row_no"] - plan["first_row"]
    join_condition = (
        (numbered["size"] == plan["size"])
        & (row_index >= 0)
        & (row_index < plan["bins"] * plan["per_bin"])
    )
    assignment = struct(
        (plan["first_bin"] + call_function("div", row_index, plan["per_bin"])).alias(
            "sequence_id"
        ),
        (plan["offset"] + row_index % plan["per_bin"] * plan["size"]).alias("offset"),
    )
    temp_col = temp_column_name(pieces)
    assigned = numbered.join(broadcast(plan), join_condition, "left").select(
        "item.*", assignment.alias(temp_col)
    )
    return with_struct_fields(assigned, col(temp_col)).drop(temp_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, concatenated ``ids`` and piece ``lengths`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )
