"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global ordering, two sets with a similarity of at least ``t`` share one of their first
``size - ceil(t size) + 1`` elements. A pair that fails this test under any ordering can therefore be pruned (Rong et
al., "Efficient and scalable processing of string similarity join", 2013).

Every ordering starts with the shingles that occur in only one document. These cannot match, so most documents are
pruned immediately. The first ordering continues by ascending document frequency, which keeps boilerplate out of the
prefixes, and its prefix shingles are the join keys. The other orderings are pseudo-random. Only candidate pairs that
pass every filter are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from fibershift.llm.frames import (
    map_groups,
    checkpoint_and_cleanup,
    store,
    temp_column_name,
)
from fibershift.llm.neighbourhoods import (
    TILE_KEYS,
    build_neighbourhoods,
    replicate_to_tiles,
    with_component_min_key,
)
from fibershift.llm.tallies import (
    CELL_SCHEMA,
    LookupResults,
    split_into_cells,
    map_rows,
    plan_shuffle_route,
    aggregate_by_key,
    map_blocks_with_results,
)
from fibershift.llm.words import (
    DocumentBlock,
    extend_ngram_hashes,
    lengths_to_offsets,
    lengths_to_run_ids,
    mix_hashes,
    build_word_blocks,
)
from fibershift.operators.graph import connected_components, with_component
from fibershift.operators.skew import join_salted

# Pads texts that are shorter than one shingle.
PADDING_HASH = np.uint64(0xBB67AE8584CAA73B)
# Per-document overhead added to the shingle count when sizing chunks. It bounds the number of documents per chunk.
DOCUMENT_WEIGHT = 250
# Shingles rarely repeat within a block, so larger blocks would use more memory without reducing shuffle size.
BLOCK_BYTES = 3 << 20
EDGE_SCHEMA = "a bigint, b bigint, similarity double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard join.

    Two texts match when the Jaccard similarity of their distinct ``words``-word shingles is at least ``threshold``.
    ``orders`` is the number of prefix filters and ``chunk_weight`` the shingles per chunk; neither affects results.
    """

    words: int = 5
    threshold: float = 0.8
    orders: int = 3
    chunk_weight: int = 250_000

    def __post_init__(self) -> None:
        if (
            min(self.words, self.orders, self.chunk_weight) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"Sizes must be positive and the threshold within (0, 1]: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


class Shingles(NamedTuple):
    """A block's sorted distinct shingle hashes, each document's set as ascending indices into them, and the set sizes."""

    keys: np.ndarray
    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, block: DocumentBlock, shingle_size: int) -> Shingles:
        pad_lengths = np.where(
            block.lengths > 0, np.maximum(shingle_size - block.lengths, 0), 0
        )
        word_hashes = np.insert(
            block.hashes[block.codes],
            np.repeat(np.cumsum(block.lengths), pad_lengths),
            PADDING_HASH,
        )
        doc_idx = lengths_to_run_ids(block.lengths + pad_lengths)
        hashes = word_hashes
        for shift in range(1, shingle_size):
            hashes = extend_ngram_hashes(hashes[:-1], word_hashes[shift:])
        within_doc = doc_idx[: len(hashes)] == doc_idx[shingle_size - 1 :]
        keys, key_idx = np.unique(hashes[within_doc], return_inverse=True)
        packed_pairs = np.sort(doc_idx[shingle_size - 1 :][within_doc] << 32 | key_idx)
        packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
        return cls(
            keys,
            packed_pairs & 0xFFFFFFFF,
            np.bincount(packed_pairs >> 32, minlength=len(block.lengths)),
        )


def _build_shingle_sets(
    blocks_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per document.

    Match candidates have a ``digest`` and, in ``share``, the shingles they share with other documents, rarest first.
    """
    route = plan_shuffle_route(blocks_df)
    numerator, denominator = similarity.ratio

    def count_shingles(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles = Shingles.of(block := DocumentBlock.of(row), similarity.words)
        yield split_into_cells(
            block.number, 0, route[0], shingles.keys, np.bincount(shingles.members)
        )

    def build_set_rows(row: pa.Table, lookup_results: LookupResults) -> pa.RecordBatch:
        keys, members, sizes = Shingles.of(
            block := DocumentBlock.of(row), similarity.words
        )
        doc_freqs = lookup_results[0][members, 0] if lookup_results else members
        offsets = lengths_to_offsets(sizes)
        n_shared = np.diff(lengths_to_offsets(doc_freqs > 1)[offsets])
        min_overlap = -(-numerator * sizes // denominator)
        prefix_lengths = np.where(
            sizes > 0, np.maximum(n_shared - min_overlap + 1, 0), 0
        )
        digests = [None] * len(sizes)
        shared_shingles = [None] * len(sizes)
        for doc in np.flatnonzero(prefix_lengths):
            span = slice(offsets[doc], offsets[doc + 1])
            digests[doc] = xxhash.xxh3_128_digest(doc_shingles := keys[members[span]])
            shared_shingles[doc] = doc_shingles[
                np.argsort(doc_freqs[span], kind="stable")[-n_shared[doc] :]
            ].view(np.int64)
        return pa.record_batch(
            {
                "key": block.keys,
                "row": block.number + np.arange(len(sizes)),
                "size": sizes,
                "prefix": prefix_lengths,
                "weight": n_shared + DOCUMENT_WEIGHT,
                "digest": pa.array(digests, pa.binary()),
                "share": pa.array(shared_shingles, pa.list_(pa.int64())),
            }
        )

    frequencies = aggregate_by_key(
        map_rows(blocks_df, count_shingles, CELL_SCHEMA), route, table=False
    ).answers
    key_type = blocks_df.schema["keys"].dataType.elementType.simpleString()
    schema = f"key {key_type}, row bigint, size bigint, prefix bigint, weight bigint, digest binary, share array<bigint>"
    return store(
        map_blocks_with_results(blocks_df, frequencies, build_set_rows, schema)
    )


class SetOverlapCounter:
    """Compute intersection sizes between sets of small integers stored contiguously in a flat array."""

    def __init__(self, members: np.ndarray, sizes: np.ndarray):
        self.members = members
        self.sizes = sizes
        self.offsets = lengths_to_offsets(sizes)
        self.marks = np.zeros(members.max() + 1, bool)

    def between(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``probe`` with each set in ``candidates``, which must all be non-empty."""
        probe_members = self.members[self.offsets[probe] : self.offsets[probe + 1]]
        sizes = self.sizes[candidates]
        starts = lengths_to_offsets(sizes)
        candidate_members = self.members[
            np.repeat(self.offsets[candidates] - starts[:-1], sizes)
            + np.arange(starts[-1])
        ]
        self.marks[probe_members] = True
        overlaps = np.add.reduceat(
            self.marks[candidate_members], starts[:-1], dtype=np.int64
        )
        self.marks[probe_members] = False
        return overlaps


def _compare_tile(
    tile: pa.RecordBatch, similarity: SimilarityConfig, every_link: bool
) -> pa.RecordBatch | None:
    """Return a tile's edges between points with different labels: all if ``every_link``, otherwise a spanning forest."""
    numerator, denominator = similarity.ratio
    points, sizes, prefix_lengths, chunks = (
        tile[name].to_numpy() for name in ("point", "size", "prefix", "chunk")
    )
    labels = tile["label"].to_numpy().copy()
    n_shared = tile["share"].value_lengths().to_numpy()
    hashes = tile["share"].flatten().to_numpy().view(np.uint64)
    row_idx = lengths_to_run_ids(n_shared)
    members = np.unique(hashes, return_inverse=True)[1]
    in_prefix = (
        np.arange(len(members))
        < (lengths_to_offsets(n_shared)[:-1] + prefix_lengths)[row_idx]
    )
    full_sets = SetOverlapCounter(members, n_shared)
    prefix_filters = [SetOverlapCounter(members[in_prefix], prefix_lengths)]
    for _ in range(1, similarity.orders):
        hashes = mix_hashes(hashes)
        prefix_filters.append(
            SetOverlapCounter(
                members[np.lexsort((hashes, row_idx))[in_prefix]], prefix_lengths
            )
        )

    edges = []
    is_cross_chunk = tile["low"][0] != tile["high"][0]
    for probe in range(len(points) - 1):
        candidates = np.arange(
            (
                np.searchsorted(chunks, chunks[probe], "right")
                if is_cross_chunk
                else probe + 1
            ),
            len(points),
        )
        candidates = candidates[labels[candidates] != labels[probe]]
        min_overlap = -(
            -numerator * (sizes[probe] + sizes) // (numerator + denominator)
        )
        candidates = candidates[
            np.minimum(n_shared[candidates], n_shared[probe]) >= min_overlap[candidates]
        ]
        for prefix_filter in prefix_filters:
            candidates = (
                candidates[prefix_filter.between(probe, candidates) > 0]
                if len(candidates)
                else candidates
            )
        if not len(candidates):
            continue
        overlaps = full_sets.between(probe, candidates)
        match_idx = np.flatnonzero(overlaps >= min_overlap[candidates])
        if not every_link:
            merged_labels, first_idx = np.unique(
                labels[candidates[match_idx]], return_index=True
            )
            labels[np.isin(labels, merged_labels)], match_idx = (
                labels[probe],
                match_idx[first_idx],
            )
        for candidate, overlap in zip(candidates[match_idx], overlaps[match_idx]):
            edges.append(
                (
                    points[probe],
                    points[candidate],
                    overlap / (sizes[probe] + sizes[candidate] - overlap),
                )
            )
    return (
        pa.record_batch(
            [np.array(column) for column in zip(*edges)], ["a", "b", "similarity"]
        )
        if edges
        else None
    )


def _build_neighbourhood_members(
    sets_df: DataFrame, points_df: DataFrame, chunk_weight: int
) -> DataFrame:
    """Return each point's shingle set once per neighbourhood it belongs to.

    Neighbourhoods that exceed one chunk are flagged as ``heavy`` and carry their ``total`` weight.
    """
    candidates_df = sets_df.filter("prefix > 0").selectExpr(
        "row AS point", "size", "prefix", "weight", "share"
    )
    prefixes_df = candidates_df.select(
        "point", "weight", F.slice("share", 1, col("prefix").cast("int")).alias("front")
    )
    # Prefer the longest prefix: among near-duplicates it covers nearly all the other prefixes, so one leader suffices.
    priority = shiftrightunsigned(xxhash64("point"), 28) - shiftleft(
        size("front").cast("long"), 36
    )
    postings_df = prefixes_df.join(points_df, "point", "left_semi").withColumn(
        "priority", priority
    )
    members_df = build_neighbourhoods(
        postings_df.withColumn("bucket", explode("front")).drop("front")
    ).drop("crowd")
    totals_df = members_df.groupBy("leader").agg(F.sum("weight").alias("total"))
    with_totals_df = join_salted(
        members_df, totals_df.filter(col("total") > chunk_weight), "leader"
    )
    with_sets_df = join_salted(
        with_totals_df, candidates_df.drop("weight"), "point", "inner"
    )
    return store(with_sets_df.withColumn("heavy", col("total").isNotNull()), ["heavy"])


class JaccardJoin:
    """Jaccard self-join over a corpus. Identical shingle sets are deduplicated into one *point* before comparison.

    Only ASCII letters are lowercased. A text shorter than one shingle has a single shingle of all its words. A text
    that is null or has no words has no shingles and never matches. Each row is a separate document, so repeated rows
    count as duplicates of each other; keys only label the results and may be null or non-unique. The threshold is
    inclusive. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        key: Column | str,
        text: str = "text",
        similarity: SimilarityConfig = SimilarityConfig(),
    ):
        self.similarity = similarity
        sets_df = _build_shingle_sets(
            build_word_blocks(docs, key, text, block_bytes=BLOCK_BYTES), similarity
        )
        point_ids_df = (
            sets_df.filter("prefix > 0")
            .groupBy("digest")
            .agg(F.min("row").alias("point"))
        )
        rows_df = join_salted(
            sets_df.select("row", "key", "size", "digest"), point_ids_df, "digest"
        )
        self.rows = checkpoint_and_cleanup(
            rows_df.select(
                "row", "key", "size", coalesce("point", "row").alias("point")
            )
        )
        self.members = _build_neighbourhood_members(
            sets_df, self.rows.filter("row = point"), similarity.chunk_weight
        )

    def _links(self, tiles_df: DataFrame, every_link: bool = False) -> DataFrame:
        compare = partial(
            _compare_tile, similarity=self.similarity, every_link=every_link
        )
        return checkpoint_and_cleanup(
            map_groups(tiles_df, TILE_KEYS, compare, EDGE_SCHEMA, ["chunk", "point"])
        )

    def _tiled(self, members_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
        """Replicate the shingle sets in ``members_df`` to every tile that their labels require."""
        tiles_df = replicate_to_tiles(
            labelled_df.select("leader", "point", "weight", "label"),
            self.similarity.chunk_weight,
        )
        return join_salted(
            tiles_df, members_df.drop("weight"), ["leader", "point"], "inner"
        )

    def _spanning_links(self) -> DataFrame:
        """Return a subset of the edges that preserves the connected components.

        A neighbourhood that fits in one chunk is a single tile. In a heavy one, each point is first assigned to two
        random chunks, which is enough to connect a large group of near-duplicates. Points still in different
        components are then compared tile by tile.
        """
        n_chunks = coalesce(
            ceil(2 * col("total") / self.similarity.chunk_weight), lit(1)
        )
        chunk_ids = array_distinct(
            array(*(pmod(xxhash64("point", lit(salt)), n_chunks) for salt in range(2)))
        )
        chunked_df = self.members.withColumn("chunk", explode(chunk_ids))
        edges_df = self._links(
            chunked_df.selectExpr(
                "*", "point AS label", "chunk AS low", "chunk AS high"
            )
        )
        if not (heavy_df := self.members.filter("heavy")).isEmpty():
            labelled_df = with_component(
                heavy_df,
                "point",
                connected_components(edges_df.select("a", "b")),
                "label",
            )
            edges_df = edges_df.union(self._links(self._tiled(heavy_df, labelled_df)))
        return edges_df.select("a", "b")

    def components(self) -> DataFrame:
        """Return each row's ``key``, ``n_shingles`` and ``component_id``, the smallest non-null key in its component."""
        components_df = with_component_min_key(self.rows, self._spanning_links())
        return components_df.selectExpr(
            "key", "size AS n_shingles", "smallest AS component_id"
        )

    def _representatives(self) -> DataFrame:
        return self.rows.groupBy("point").agg(F.min("key").alias("representative"))

    def membership(self) -> DataFrame:
        """Return each row's ``key`` and ``representative``, the smallest key among rows with the same non-empty set."""
        return join_salted(self.rows, self._representatives(), "point").select(
            "key", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct sets once: representatives ``first`` and ``second``, and ``similarity``.

        Unlike ``components``, the cost is quadratic in the size of a near-duplicate group, because the output is too.
        """
        labelled_df = self.members.withColumn("label", col("point"))
        edges_df = self._links(self._tiled(self.members, labelled_df), every_link=True)
        edges_df = edges_df.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
        ).distinct()
        for endpoint in ("a", "b"):
            edges_df = join_salted(
                edges_df,
                self._representatives().toDF(endpoint, f"key_{endpoint}"),
                endpoint,
            )
        return edges_df.selectExpr(
            "least(key_a, key_b) AS first",
            "greatest(key_a, key_b) AS second",
            "similarity",
        )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest key in each near-duplicate group, with all its columns.

    Null keys sort last, and ties are broken by a hash of the text. Rows with the same key and text are reduced to
    one, even if the text is empty.
    """
    dedup_key = struct(
        isnull(key).alias("unnamed"),
        col(key).alias("key"),
        xxhash64(text).alias("version"),
    )
    components_df = JaccardJoin(docs, dedup_key, text, similarity).components()
    temp_col = temp_column_name(docs)
    retained_keys_df = checkpoint_and_cleanup(
        components_df.filter("key = component_id").select(col("key").alias(temp_col))
    )
    retained_df = docs.withColumn(temp_col, dedup_key).join(
        retained_keys_df.hint("shuffle_hash"), temp_col, "left_semi"
    )
    return retained_df.dropDuplicates([temp_col]).drop(temp_col)
