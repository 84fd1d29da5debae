"""Byte-level BPE tokenisation from a rank file, backed by sentencepiece.

Rank-based BPE and sentencepiece both merge the adjacent pair that forms the highest-priority piece, taking the
leftmost on ties. A rank file can therefore be converted to a sentencepiece model without training: each byte maps
to a distinct character, each piece is scored by its negative rank, and normalisation is disabled. Decoding maps the
characters back to bytes.
"""

from __future__ import annotations

import base64
import struct
import unicodedata
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from fibershift.llm.frames import make_arrow_udf, sanitize_text
from fibershift.llm.words import lengths_to_offsets

# The published pre-tokenisation pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes map to code points starting at U+0100, none of which has a special meaning in sentencepiece.
BYTE_TO_CHAR = [0x100 + byte for byte in range(256)]
CHAR_TO_BYTE = {code_point: byte for byte, code_point in enumerate(BYTE_TO_CHAR)}
# Enum values from sentencepiece's protobuf schema: three piece types and the model type.
NORMAL, UNKNOWN, CONTROL = 1, 2, 3
BPE_MODEL_TYPE = 2
MAX_CACHED_PRE_TOKENS = 400_000
MAX_CACHED_LENGTH = 40


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _bytes_to_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_TO_CHAR)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise a sentencepiece BPE model with ranks as piece ids. Unused ranks get placeholders that never match."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
    tokens_by_rank = {rank: token for token, rank in ranks.items() if token}
    pieces = [
        (
            (_bytes_to_chars(tokens_by_rank[rank]), NORMAL)
            if rank in tokens_by_rank
            else (f"<unused{rank}>", CONTROL)
        )
        for rank in range(max(tokens_by_rank) + 1)
    ]
    vocabulary = b"".join(
        _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, piece.encode())
            + _encode_protobuf_field(2, float(-rank))
            + _encode_protobuf_field(3, piece_type),
        )
        for rank, (piece, piece_type) in enumerate([*pieces, ("<unk>", UNKNOWN)])
    )
    # Disable fields 3 to 5, which would add a leading space, collapse whitespace and escape whitespace.
    normaliser = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return (
        vocabulary
        + _encode_protobuf_field(2, _encode_protobuf_field(3, BPE_MODEL_TYPE))
        + _encode_protobuf_field(3, normaliser)
    )


class _Encoder(dict):
    """Maps pre-tokens to packed token ids. Caches the first pre-tokens seen, which tend to be the most frequent."""

    def __init__(self, model: bytes, pattern: str):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.pattern = regex.compile(pattern)
        self.splitter = Split(Regex(pattern), "removed", invert=True)

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens.

        ``regex`` is faster, but treats some recent Unicode characters as letters where tiktoken does not, so text
        with unassigned code points falls back to the ``tokenizers`` splitter.
        """
        if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
            return self.pattern.findall(text, concurrent=False)
        return [pre_token for pre_token, _ in self.splitter.pre_tokenize_str(text)]

    def __missing__(self, pre_token: str) -> bytes:
        ids = array(
            "i", self.processor.encode(_bytes_to_chars(pre_token.encode()))
        ).tobytes()
        if len(self) < MAX_CACHED_PRE_TOKENS and len(pre_token) <= MAX_CACHED_LENGTH:
            self[pre_token] = ids
        return ids

    def __call__(self, texts: pa.Array) -> pa.Array:
        packed_ids = [
            b"".join(map(self.__getitem__, self.split(text)))
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets(np.array([len(ids) // 4 for ids in packed_ids]))
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )


def _build_decoder(model: bytes) -> Callable[[pa.Array], pa.Array]:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    unused_mask = [piece.startswith("<") for piece in pieces]
    tokens = pa.array(
        [piece.translate(CHAR_TO_BYTE).encode("latin-1") for piece in pieces],
        mask=unused_mask,
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(
            np.where((ids >= 0) & (ids < len(tokens)), ids, processor.unk_id())
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()),
            pa.scalar(b""),
        )

    return decode


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary and its pre-tokenisation pattern. It is serialised with the tasks and needs no shuffle.

    Encoding and decoding work row by row and keep all other columns, overwriting the output column if it exists.
    Duplicate rows are preserved, texts are never truncated, and empty input gives empty output.
    """

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        return cls(serialise_model(ranks), pattern)

    def encode(
        self, docs_df: DataFrame, text_col: str = "text", output_col: str = "ids"
    ) -> DataFrame:
        """Add each text's token ids, without special tokens. Null or empty text gives an empty array."""
        encode_udf = make_arrow_udf(
            docs_df.sparkSession,
            lambda: _Encoder(self.model, self.pattern),
            "array<int>",
        )
        return docs_df.withColumn(output_col, encode_udf(sanitize_text(text_col)))

    def decode(
        self, docs_df: DataFrame, ids_col: str = "ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add the bytes decoded from the token ids, which may not be valid UTF-8.

        The result is null if the array is null or contains a null or out-of-vocabulary id.
        """
        decode_udf = make_arrow_udf(
            docs_df.sparkSession, lambda: _build_decoder(self.model), "binary"
        )
        return docs_df.withColumn(output_col, decode_udf(col(ids_col)))
