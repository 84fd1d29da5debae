"""Quality filtering based on how far a document's character and word distributions are from those of its language.

Each language in the corpus gets a profile with two histograms: one over character classes, and one over its most
common words plus a final bin for all other words. A document is rejected when the Jensen-Shannon distance between
either of its histograms and the profile is too large. Short texts are noisy samples of their language, so two
safeguards apply: texts below a minimum length are always rejected, and above it shorter texts get looser thresholds.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, percentile, row_number

from fibershift.llm.frames import (
    make_arrow_udf,
    configure_workers,
    store,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from fibershift.llm.words import (
    WHITE_SPACE,
    TokenizedBatch,
    extend_ngram_hashes,
    lengths_to_offsets,
    lengths_to_run_ids,
    split_words,
)

SYMBOLS = "#*$%&|<>"
WORD_PUNCTUATION = ".,;:!?¡¿\"'()[]«»“”„…"
CHAR_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "symbol", "other")
CATEGORY_TO_CHAR_CLASS = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
}
# Some romanizations end each word with a tone number, as in "nei5 hou2".
TONE_NUMBER = re.compile(r"(?<!\S)([^\W\d_]{2,}+)\d{1,2}(?!\w)")
# Character class ratios are quantized into this many bins, which makes their medians exact and mergeable.
RATIO_BINS = 1_000
METRICS_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    "base_failed: boolean, kept: boolean, nearest_lang: string, char_distance: double, word_distance: double>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. For a text of ``n`` words, the maximum distance is ``sqrt(limit ** 2 + noise / n)``."""

    min_words: int = 50
    max_repeated_percent: int = 50
    char_limit: float = 0.15
    char_noise: float = 3.0
    word_limit: float = 0.28
    word_noise: float = 7.0


class LanguageProfile(NamedTuple):
    """A language's distributions over ``CHAR_CLASSES`` and over its common ``words``, with a final bin for the rest."""

    lang: str
    char_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def jensen_shannon_distances(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) between each row of counts and a reference distribution. All-zero rows get 1."""
    totals = counts.sum(axis=1, keepdims=True)
    probabilities = counts / np.maximum(totals, 1)

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -np.sum(
            distribution * np.log2(np.where(distribution > 0, distribution, 1)), axis=-1
        )

    divergences = (
        entropy((probabilities + reference) / 2)
        - (entropy(probabilities) + entropy(reference)) / 2
    )
    return np.where(totals[:, 0] > 0, np.sqrt(divergences.clip(0, 1)), 1.0)


def _classify_char(character: str) -> str:
    if character.isspace():
        return "space"
    if character in SYMBOLS:
        return "symbol"
    return (
        "capital"
        if character.isupper()
        else CATEGORY_TO_CHAR_CLASS.get(unicodedata.category(character)[0], "other")
    )


def _count_char_classes(texts: Sequence[str]) -> np.ndarray:
    encoded_texts = [
        np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in texts
    ]
    class_lookup = np.full(0x110000, len(CHAR_CLASSES), np.uint8)
    counts = np.zeros((len(texts), len(CHAR_CLASSES) + 1), np.int64)
    for row, code_points in zip(counts, encoded_texts):
        row[:] = np.bincount(class_lookup.take(code_points), minlength=len(row))
        if row[-1]:
            unclassified = np.unique(
                code_points[class_lookup.take(code_points) == len(CHAR_CLASSES)]
            )
            class_lookup[unclassified] = [
                CHAR_CLASSES.index(_classify_char(chr(code_point)))
                for code_point in unclassified
            ]
            row[:] = np.bincount(class_lookup.take(code_points), minlength=len(row))
    return counts[:, :-1]


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(vocabulary), WORD_PUNCTUATION)


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    """Count the words in each text that are covered by a trigram occurring more than once in that text."""
    doc_indices = lengths_to_run_ids(words.lengths)
    codes = words.codes.astype(np.uint64)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_hashes = extend_ngram_hashes(
        extend_ngram_hashes(
            extend_ngram_hashes(doc_indices[:-2].view(np.uint64), codes[:-2]),
            codes[1:-1],
        ),
        codes[2:],
    )[starts]
    sorted_hashes = np.sort(trigram_hashes)
    is_repeated = pc.is_in(
        trigram_hashes,
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    is_covered = np.zeros(len(codes), bool)
    is_covered[
        starts[is_repeated.to_numpy(zero_copy_only=False)][:, None] + np.arange(3)
    ] = True
    return np.bincount(doc_indices[is_covered], minlength=len(words.lengths))


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _fails_base_rules(
    n_words: np.ndarray, n_repeated: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeated_percent * n_words.astype(np.int64)
    )


def _nearest_char_distances(
    texts: Sequence[str], profiles: Sequence[LanguageProfile]
) -> np.ndarray:
    """Return the character distance from each unknown-language text to the nearest profile, ignoring tone numbers."""
    char_counts = _count_char_classes([TONE_NUMBER.sub(r"\1", text) for text in texts])
    return np.min(
        [
            jensen_shannon_distances(char_counts, profile.char_shares)
            for profile in profiles
        ],
        axis=0,
    )


def _compute_metrics(
    texts: pa.Array, profiles: Sequence[LanguageProfile], rules: QualityRules
) -> pa.Array:
    """Compute each text's quality metrics, plus a fallback keep decision for when its language has no profile."""
    words = split_words(texts)
    strings = texts.to_pylist()
    n_words = words.lengths.astype(np.int64)
    n_repeated = _count_repeated_words(words)
    offsets = lengths_to_offsets(words.lengths)
    base_failed = _fails_base_rules(n_words, n_repeated, rules)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values.to_numpy()[words.codes])[offsets])

    doc_indices = lengths_to_run_ids(words.lengths)
    normalized_vocab = _normalize_words(words.vocabulary)
    char_counts = _count_char_classes(strings)
    noise = np.outer([rules.char_noise, rules.word_noise], 1 / np.maximum(n_words, 1))
    thresholds = np.sqrt(
        np.array([[rules.char_limit], [rules.word_limit]]) ** 2 + noise
    )
    nearest_lang = np.full(len(texts), None)
    best_ratio = np.full(len(texts), np.inf)
    best_distances = np.zeros_like(thresholds)
    for profile in profiles:
        bins = (
            pc.index_in(
                normalized_vocab, pa.array(profile.words, normalized_vocab.type)
            )
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        n_bins = len(profile.word_shares)
        is_common = bins >= 0
        word_counts = np.bincount(
            doc_indices[is_common] * n_bins + bins[is_common],
            minlength=len(texts) * n_bins,
        ).reshape(-1, n_bins)
        word_counts[:, -1] = n_words - word_counts.sum(axis=1)
        histograms = (char_counts, profile.char_shares), (
            word_counts,
            profile.word_shares,
        )
        distances = np.array([jensen_shannon_distances(*pair) for pair in histograms])
        is_closer = (
            threshold_ratio := (distances / thresholds).max(axis=0)
        ) < best_ratio
        nearest_lang[is_closer], best_ratio[is_closer], best_distances[:, is_closer] = (
            profile.lang,
            threshold_ratio[is_closer],
            distances[:, is_closer],
        )

    is_unscored = np.isinf(best_ratio)
    metrics = {
        "n_words": n_words,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": np.array([sum(map(text.count, SYMBOLS)) for text in strings]),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in strings]),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & (is_unscored | (best_ratio <= 1)),
        "nearest_lang": pa.array(nearest_lang, pa.string()),
        "char_distance": pa.array(best_distances[0], mask=is_unscored),
        "word_distance": pa.array(best_distances[1], mask=is_unscored),
    }
    kept_if_foreign = metrics["kept"].copy()
    if (is_outlier := ~base_failed & ~kept_if_foreign).any():
        char_distances = _nearest_char_distances(
            texts.filter(is_outlier).to_pylist(), profiles
        )
        kept_if_foreign[is_outlier] = char_distances <= thresholds[0, is_outlier]
    result = {
        "measures": pa.record_batch(metrics).to_struct_array(),
        "kept_if_foreign": kept_if_foreign,
    }
    return pa.record_batch(result).to_struct_array()


def _collect_language_stats(
    lang: str, texts: pa.Array, rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield document and occurrence counts per word and character class ratio, for texts passing the base rules."""

    def build_batch(
        feature: str, values: pa.Array, doc_counts: np.ndarray, term_counts: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            pa.repeat(lang, len(values)),
            pa.repeat(feature, len(values)),
            values.cast(pa.string()),
        ]
        return pa.record_batch(
            [*columns, doc_counts, term_counts],
            ["lang", "feature", "value", "holders", "uses"],
        )

    words = split_words(texts)
    is_valid = ~_fails_base_rules(
        words.lengths, _count_repeated_words(words), rules
    ) & (words.lengths > 0)
    normalized_vocab = _normalize_words(words.vocabulary).dictionary_encode()
    doc_indices = lengths_to_run_ids(words.lengths)
    doc_word_pairs = np.sort(
        (doc_indices << 32 | normalized_vocab.indices.to_numpy()[words.codes])[
            is_valid[doc_indices]
        ]
    )
    term_counts = np.bincount(
        doc_word_pairs & 0xFFFFFFFF, minlength=len(normalized_vocab.dictionary)
    )
    doc_counts = np.bincount(
        doc_word_pairs[np.diff(doc_word_pairs, prepend=-1) != 0] & 0xFFFFFFFF,
        minlength=len(term_counts),
    )
    yield build_batch(
        "word", normalized_vocab.dictionary, doc_counts, term_counts
    ).filter(term_counts > 0)

    char_counts = _count_char_classes(texts.filter(is_valid).to_pylist())
    for char_class, binned_ratios in zip(
        CHAR_CLASSES,
        np.rint(RATIO_BINS * char_counts.T / char_counts.sum(axis=1)).astype(np.int64),
    ):
        values, doc_counts = np.unique(binned_ratios, return_counts=True)
        yield build_batch(char_class, pa.array(values), doc_counts, doc_counts)


def learn_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    rules: QualityRules = QualityRules(),
    n_common_words: int = 32,
    min_documents: int = 10,
    max_languages: int = 500,
) -> list[LanguageProfile]:
    """Build a profile for each language from all of its documents that pass the base rules.

    Profiles are robust to outliers: character ratios are medians over documents, and common words are ranked by
    document frequency. A language needs at least ``min_documents`` passing documents, and null languages are skipped.
    Only the profiles are collected to the driver. More than ``max_languages`` of them raises ``ValueError``, since
    that suggests the column does not hold languages.
    """

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                yield from _collect_language_stats(
                    lang, batch["text"].filter(pc.equal(batch["lang"], lang)), rules
                )

    configure_workers(docs.sparkSession)
    texts_df = docs.select(
        col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).dropna()
    partial_stats_df = texts_df.mapInArrow(
        compute_partition_stats,
        "lang string, feature string, value string, holders bigint, uses bigint",
    )
    sum_exprs = F.sum("holders").alias("holders"), F.sum("uses").alias("uses")
    stats_df = store(
        partial_stats_df.groupBy("lang", "feature", "value").agg(*sum_exprs)
    )

    totals_df = (
        stats_df.groupBy("lang")
        .pivot("feature", ["space", "word"])
        .sum("uses")
        .toDF("lang", "documents", "words")
    )
    eligible_langs_df = totals_df.filter(col("documents") >= min_documents).select(
        "lang", "words"
    )
    if (
        len(total_words := dict(eligible_langs_df.limit(max_languages + 1).collect()))
        > max_languages
    ):
        raise ValueError(
            f"The column {lang_col} names more than {max_languages} languages."
        )
    stats_df = stats_df.filter(col("lang").isin(list(total_words)))
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("holders"), "value")
    )
    common_words_df = (
        stats_df.filter("feature = 'word'")
        .withColumn("rank", rank)
        .filter(col("rank") <= n_common_words)
    )
    median_expr = percentile(col("value").try_cast("int"), 0.5, col("holders"))
    medians = defaultdict(dict)
    word_counts = defaultdict(dict)
    for lang, feature, median in (
        stats_df.filter("feature <> 'word'")
        .groupBy("lang", "feature")
        .agg(median_expr)
        .collect()
    ):
        medians[lang][feature] = median
    for lang, word, count in sorted(
        common_words_df.select("lang", "value", "uses").collect()
    ):
        word_counts[lang][word] = count

    profiles = []
    for lang, total in sorted(total_words.items()):
        # Smooth by half a bin so that a class missing from most documents does not get zero probability.
        char_weights = (
            np.array([medians[lang][feature] for feature in CHAR_CLASSES]) + 0.5
        )
        counts = np.array(
            [*word_counts[lang].values(), total - sum(word_counts[lang].values())]
        )
        profiles.append(
            LanguageProfile(
                lang,
                char_weights / char_weights.sum(),
                list(word_counts[lang]),
                counts / total,
            )
        )
    return profiles


def assess_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile] | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the ``METRICS_SCHEMA`` columns, computed over each full text, replacing any columns of the same name.

    ``kept`` is the filter decision. ``base_failed`` flags texts that are too short (including null and empty ones)
    or consist mostly of repeated trigrams. Other texts are kept if they are within the thresholds of any profile, so
    a wrong or null language label carries no penalty. The best match is ``nearest_lang``, with ties broken
    alphabetically. If a text's language has no profile, its common words are unknown, so it only has to be within the
    character threshold of any profile. The base rules decide alone only when there are no profiles at all. Rows are
    evaluated independently, including duplicates.

    Empty input gives empty output. Profiles are learned from ``docs`` unless provided, e.g. from a trusted corpus.
    """
    if profiles is None:
        profiles = learn_language_profiles(docs, text_col, lang_col, rules)
    return_type = f"struct<measures: {METRICS_SCHEMA}, kept_if_foreign: boolean>"
    temp_col = temp_column_name(docs)
    metrics_udf = make_arrow_udf(
        docs.sparkSession,
        lambda: lambda texts: _compute_metrics(texts, profiles, rules),
        return_type,
    )
    is_unknown_lang = col(lang_col).isNotNull() & ~col(lang_col).cast("string").isin(
        [profile.lang for profile in profiles]
    )
    metrics_df = with_struct_fields(
        docs.withColumn(temp_col, metrics_udf(sanitize_text(text_col))),
        col(temp_col)["measures"],
    )
    return metrics_df.withColumn(
        "kept", col("kept") | (is_unknown_lang & col(temp_col)["kept_if_foreign"])
    ).drop(temp_col)
