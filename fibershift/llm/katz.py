"""An n-gram language model with Katz backoff (Katz, "Estimation of probabilities from sparse data", 1987).

A word ``w`` seen ``r`` times after the context ``h`` has probability ``d(r) r / total(h)``, where ``d`` is the
Good-Turing discount. Any other word has ``weight(h)`` times its probability given the next shorter context, where
the backoff weight normalises the distribution to sum to 1. No n-grams are pruned.

Tokens are the words of a text with A-Z lower-cased, followed by one end token. Contexts are truncated at the start
of the text, which is itself a context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fibershift.llm.frames import store
from fibershift.llm.tallies import (
    CELL_SCHEMA,
    LookupResults,
    split_into_cells,
    look_up_keys,
    map_rows,
    numbers_of,
    plan_shuffle_route,
    aggregate_by_key,
    map_blocks_with_results,
)
from fibershift.llm.words import (
    DocumentBlock,
    extend_ngram_hashes,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from fibershift.storage import Folder

# Following Katz, counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
END_TOKEN_HASH = np.uint64(0x6A09E667F3BCC908)
# The maximum hash value, so appending it to a sorted array preserves the order.
START_TOKEN_HASH = np.uint64(2**64 - 1)


class NGrams(NamedTuple):
    """A block's sorted distinct n-gram hashes (``keys``) and each token's index into them (``at``)."""

    keys: np.ndarray
    at: np.ndarray


class TokenNGrams:
    """The n-grams that end at each token of a block, and the contexts that precede it."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.block = block = DocumentBlock.of(row)
        codes = np.insert(block.codes, np.cumsum(block.lengths), len(block.hashes))
        keys, inverse = np.unique(
            np.append(block.hashes, END_TOKEN_HASH), return_inverse=True
        )
        self._grams = {1: NGrams(keys, inverse[codes])}

    def _hashes(self, order: int) -> np.ndarray:
        word_hashes = np.take(*self._grams[1])
        return (
            word_hashes
            if order == 1
            else extend_ngram_hashes(np.take(*self.contexts(order)), word_hashes)
        )

    def counted(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of ``grams`` and their counts. Several times cheaper than computing the inverse index."""
        return np.unique(self._hashes(order), return_counts=True)

    def grams(self, order: int) -> NGrams:
        if order not in self._grams:
            self._grams[order] = NGrams(
                *np.unique(self._hashes(order), return_inverse=True)
            )
        return self._grams[order]

    def contexts(self, order: int) -> NGrams:
        lower_order = self.grams(order - 1)
        indices = np.roll(lower_order.at, 1)
        indices[lengths_to_offsets(self.block.lengths + 1)[:-1]] = len(lower_order.keys)
        return NGrams(np.append(lower_order.keys, START_TOKEN_HASH), indices)


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Return the discount for each count from 0 to ``MAX_DISCOUNTED_COUNT + 1``, given the n-gram count histogram.

    A count whose estimate is undefined or outside (0, 1), as happens in small corpora, is not discounted.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    min_reliable = MAX_DISCOUNTED_COUNT + 1
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = min_reliable * count_of_counts[min_reliable] / count_of_counts[1]
        turing_ratios = (
            (counts + 1)
            * count_of_counts[counts + 1]
            / (counts * count_of_counts[counts])
        )
        discounts = (turing_ratios - correction) / (1 - correction)
    return np.concatenate(
        [[1.0], np.where((discounts > 0) & (discounts < 1), discounts, 1.0), [1.0]]
    )


def _reserve_unseen_mass(
    occurrences: np.ndarray, freed_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total and unseen-word mass, adding a pseudocount where discounting frees no mass."""
    pseudocount = freed_mass == 0
    return occurrences + pseudocount, (freed_mass + pseudocount) / (
        occurrences + pseudocount
    )


def _compute_totals_and_backoff_weights(sums: np.ndarray) -> np.ndarray:
    occurrences, freed_mass, lower_order_mass = sums.T
    totals, unseen_mass = _reserve_unseen_mass(occurrences, freed_mass)
    return np.column_stack([totals, unseen_mass / (1 - lower_order_mass)])


@dataclass(frozen=True)
class KatzEstimator:
    """The discounts and corpus statistics needed to compute probabilities from the model's tables.

    The mass freed by unigram discounting is divided evenly among ``unseen_types`` words, Chao's estimate of the number
    missing from the corpus. Assigning it all to a single unknown word would make gibberish more likely than prose.
    """

    discounts: dict[int, np.ndarray]
    tokens: int
    types: int
    total: float
    unseen_types: float
    unseen_probability: float

    @classmethod
    def of(cls, counts_df: DataFrame, order: int) -> KatzEstimator:
        def build_histogram(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            (cell,) = row.to_pylist()
            counts = numbers_of(cell)[:, 0]
            count_bins = np.minimum(counts, MAX_DISCOUNTED_COUNT + 2)
            types = np.bincount(count_bins)
            tokens = np.bincount(count_bins, counts).astype(np.int64)
            columns = [
                np.full(len(types), cell["part"]),
                np.arange(len(types)),
                types,
                tokens,
            ]
            yield pa.record_batch(columns, ["part", "seen", "types", "tokens"])

        histograms = map_rows(
            counts_df,
            build_histogram,
            "part bigint, seen bigint, types bigint, tokens bigint",
        )
        types, tokens = np.zeros((2, order + 1, MAX_DISCOUNTED_COUNT + 3), np.int64)
        for part, count_bin, *sums in (
            histograms.groupBy("part", "seen").sum("types", "tokens").collect()
        ):
            types[part, count_bin], tokens[part, count_bin] = sums
        discounts = {n: good_turing_discounts(types[n]) for n in range(1, order + 1)}
        total, unseen_mass = _reserve_unseen_mass(
            tokens[1].sum(), tokens[1, :-1] @ (1 - discounts[1])
        )
        singletons, doubletons = map(float, types[1, 1:3])
        n_unseen = 1 + singletons * (singletons - 1) / (2 * (doubletons + 1))
        return cls(
            discounts,
            int(tokens[1].sum()),
            int(types[1].sum()),
            float(total),
            n_unseen,
            unseen_mass / n_unseen,
        )

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[order].take(counts, mode="clip")

    def probabilities(
        self, order: int, tokens: TokenNGrams, results: LookupResults
    ) -> np.ndarray:
        """Return the probability of each token given the preceding ``order - 1`` tokens."""
        counts = results[order][:, 0]
        discounted = (counts * self.discount(order, counts))[tokens.grams(order).at]
        if order == 1:
            return np.where(
                discounted > 0, discounted / self.total, self.unseen_probability
            )
        lower_order_probs = self.probabilities(order - 1, tokens, results)
        total, backoff_weight = results[-order][tokens.contexts(order).at].T
        return np.where(
            discounted > 0, discounted / total, backoff_weight * lower_order_probs
        )


def _aggregate_contexts(
    blocks: DataFrame,
    results_df: DataFrame,
    estimator: KatzEstimator,
    order: int,
    shards: int,
) -> DataFrame:
    """Sum each context's occurrences, mass freed by discounting, and lower-order probability of its continuations."""

    def compute_partial_sums(row: pa.Table, results: LookupResults) -> pa.RecordBatch:
        tokens = TokenNGrams(row)
        counts = results[order][tokens.grams(order).at, 0]
        contexts = tokens.contexts(order)
        # Divide the last term by the n-gram's count so that it contributes exactly once across all blocks.
        terms = (
            None,
            1 - estimator.discount(order, counts),
            estimator.probabilities(order - 1, tokens, results) / counts,
        )
        partial_sums = np.column_stack(
            [np.bincount(contexts.at, term, len(contexts.keys)) for term in terms]
        )
        return split_into_cells(
            tokens.block.number, -order, shards, contexts.keys, partial_sums
        )

    return map_blocks_with_results(
        blocks, results_df, compute_partial_sums, CELL_SCHEMA
    )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored as one table, partitioned by ``part`` and sharded by hash range.

    Part ``n`` holds the n-gram counts, and part ``-n`` holds the total and backoff weight of their contexts.
    Input comes from ``build_word_blocks``, so text used for both training and scoring is tokenised only once::

        blocks = build_word_blocks(docs, "doc_id")
        scores = KatzModel.train(blocks, order=3).score(blocks)
    """

    order: int
    table: DataFrame
    estimator: KatzEstimator

    @classmethod
    def train(cls, blocks: DataFrame, order: int = 2) -> KatzModel:
        """Train a model by counting all n-grams up to ``order``. Duplicate rows are counted each time they occur."""
        if order < 1:
            raise ValueError(f"order must be at least 1, but is {order}")
        route = plan_shuffle_route(blocks)

        def count_ngrams(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            tokens = TokenNGrams(row)
            for n in range(1, order + 1):
                yield split_into_cells(
                    tokens.block.number, n, route[0], *tokens.counted(n)
                )

        table, results_df = aggregate_by_key(
            map_rows(blocks, count_ngrams, CELL_SCHEMA), route
        )
        estimator = KatzEstimator.of(table, order)
        for n in range(2, order + 1):
            sums = _aggregate_contexts(
                blocks, results_df.filter(col("part") <= n), estimator, n, route[0]
            )
            contexts = aggregate_by_key(
                sums, route, _compute_totals_and_backoff_weights, answers=n < order
            )
            table = table.unionByName(contexts.table)
            results_df = results_df.unionByName(contexts.answers)
        return cls(order, table, estimator)

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        folder = Folder(self.table.sparkSession, path)
        if folder.exists():
            raise FileExistsError(f"{path} exists already.")
        store(self.table, ["part"], folder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        table = spark.read.schema(CELL_SCHEMA).parquet(path)
        order = table.agg(F.max("part")).first()[0] or 1
        return cls(order, table, KatzEstimator.of(table.filter("part > 0"), order))

    def score(self, blocks: DataFrame, key: str = "doc_id") -> DataFrame:
        """Return one row of scores per document, with the document key in the column named by ``key``.

        ``score`` is the log10 probability of its ``n_tokens`` tokens, ``n_known`` of which occur in the training
        text. ``unigram_score`` is a baseline: the same measure under a unigram model with add-0.5 smoothing.

        A null or empty text consists of the end token only. Rows are scored independently, so keys may be null or
        duplicated. Long texts are not truncated, and blocks carry no other columns. Empty input returns no rows, and
        a model trained on empty input scores every text 0.
        """
        order, estimator = self.order, self.estimator
        route = plan_shuffle_route(blocks, self.table)

        def request_counts(row: pa.RecordBatch) -> list[pa.RecordBatch]:
            tokens = TokenNGrams(row)
            return [
                split_into_cells(tokens.block.number, n, route[0], tokens.counted(n)[0])
                for n in range(1, order + 1)
            ]

        def request_contexts(row: pa.RecordBatch) -> list[pa.RecordBatch]:
            tokens = TokenNGrams(row)
            return [
                split_into_cells(
                    tokens.block.number, -n, route[0], tokens.contexts(n).keys
                )
                for n in range(2, order + 1)
            ]

        def score_block(row: pa.Table, results: LookupResults) -> pa.RecordBatch:
            tokens = TokenNGrams(row)
            doc_indices = lengths_to_run_ids(tokens.block.lengths + 1)
            unigram_counts = results[1][tokens.grams(1).at, 0]
            smoothed_probs = (unigram_counts + 0.5) / (
                estimator.tokens + 0.5 * (estimator.types + 1)
            )
            return pa.record_batch(
                {
                    key: tokens.block.keys,
                    "n_tokens": np.bincount(doc_indices),
                    "n_known": np.bincount(doc_indices, unigram_counts > 0).astype(
                        np.int64
                    ),
                    "unigram_score": np.bincount(doc_indices, np.log10(smoothed_probs)),
                    "score": np.bincount(
                        doc_indices,
                        np.log10(estimator.probabilities(order, tokens, results)),
                    ),
                }
            )

        counts = look_up_keys(
            self.table.filter("part > 0"),
            map_rows(blocks, request_counts, CELL_SCHEMA),
            route,
            np.array([0]),
        )
        contexts = look_up_keys(
            self.table.filter("part < 0"),
            map_rows(blocks, request_contexts, CELL_SCHEMA),
            route,
            np.ones(2),
        )
        key_type = blocks.schema["keys"].dataType.elementType.simpleString()
        schema = f"`{key}` {key_type}, n_tokens bigint, n_known bigint, unigram_score double, score double"
        return map_blocks_with_results(
            blocks, counts.unionByName(contexts), score_block, schema
        )
