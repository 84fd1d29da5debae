"""Toxicity scoring based on fuzzy lexicon matches and their context.

Words are matched against toxic terms within a small edit distance, which catches ``id1ot`` and ``stuupid``. The
context of each hit determines how much it counts as abuse or as a mention: quotation marks and reporting verbs
indicate a mention, while second-person words indicate abuse. Logistic regression turns these features into a score.
The main feature is the highest-scoring window of the text, so abuse is not diluted in long documents.

Terms, misspelling weights and model weights are learned from labels. A lexicon can also be supplied directly.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from fibershift.llm.frames import (
    make_arrow_udf,
    checkpoint_and_cleanup,
    store,
    sanitize_text,
    with_struct_fields,
)
from fibershift.llm.levenshtein import FuzzyLexicon

# Maps each opening quotation mark to its valid closing marks.
QUOTE_PAIRS = {'"': '"', "“": "”", "„": "“”", "«": "»", "»": "«", "‘": "’"}
# Matches words (including symbols substituted for inner letters), quotation marks and newlines.
TOKEN = re.compile(r"""\w++(?:[*!$@]++\w++)*+|["“”„«»‘’\n]""")
# Reported-speech and second-person cue words in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote writes called quoted quote shouted reported word term insult slur "
    "sagte schrieb nannte zitat wort dit écrit traité citation mot dijo escribió llamó cita palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)
# Window sizes, in tokens on each side of a hit, for detecting cue words and for summing nearby hits.
CUE_WINDOW = 6
HIT_WINDOW = 50
# Mention weights for quoted and reported hits, and the extra abuse weight for second-person hits.
QUOTED, REPORTED, ADDRESSED = 0.7, 0.3, 0.5
# Weights for the intercept, max window score, total abuse and total mentions. Training starts from these values
# and is regularized toward them.
PRIOR_WEIGHTS = (-3.0, 5.5, 0.5, 0.0)
# Default weights for hits at edit distance 0, 1 and 2, before adjusting for labels.
PRIOR_EDIT_WEIGHTS = (1.0, 0.85, 0.7)
MIN_PRECISION = 0.8
# Prefix lengths for pooling counts across word forms. Stems end in a hyphen so they cannot collide with tokens.
STEM_LENGTHS = (4, 5, 6, 7)
MAX_CACHED_WORDS = 500_000
MAX_CACHED_LENGTH = 40


def tokenize(text: str) -> list[str]:
    return TOKEN.findall(unicodedata.normalize("NFKC", text).lower())


def allowed_edits(term: str) -> int:
    return (len(term) >= 5) + (len(term) >= 8)


def _quoted_token_mask(tokens: list[str]) -> np.ndarray:
    """Return a mask of the tokens inside quotations that open and close on the same line."""
    mask = np.zeros(len(tokens), bool)
    quote_start = None
    for index, token in enumerate(tokens):
        if quote_start is None:
            quote_start = index if token in QUOTE_PAIRS else None
        elif token == "\n" or token in QUOTE_PAIRS[tokens[quote_start]]:
            mask[quote_start:index], quote_start = token != "\n", None
    return mask


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier.

    ``trust`` maps each term to its weights by edit distance. ``innocent`` is an allowlist of benign words that
    resemble toxic terms.
    """

    trust: Mapping[str, tuple[float, ...]]
    innocent: frozenset[str] = frozenset()
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    @classmethod
    def from_terms(
        cls, terms: Iterable[str], innocent: Iterable[str] = ()
    ) -> ToxicityModel:
        """Build a model from lowercase single-word terms using the prior weights. No labels are required."""
        return cls(
            {term: PRIOR_EDIT_WEIGHTS[: allowed_edits(term) + 1] for term in terms},
            frozenset(innocent),
        )

    def lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(
            {term: len(edit_weights) - 1 for term, edit_weights in self.trust.items()}
        )

    def features(self, spark: SparkSession, text: str) -> Column:
        return make_arrow_udf(spark, lambda: _FeatureExtractor(self), "array<double>")(
            sanitize_text(text)
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

        Each row is scored independently from its full text, without a shuffle. Null or empty text gets the same
        score as text with no hits. Duplicate rows get identical scores, and empty input produces empty output.
        """
        weights = array(*map(lit, self.weights))
        products = zip_with(
            self.features(docs.sparkSession, text),
            weights,
            lambda value, weight: value * weight,
        )
        logit = aggregate(products, lit(0.0), lambda acc, product: acc + product)
        scored = with_struct_fields(
            docs, struct((1 / (1 + exp(-logit))).alias("score"))
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


class _FeatureExtractor(dict):
    """Extracts features from batches of texts, caching word weights until the cache is full."""

    def __init__(self, model: ToxicityModel):
        self.model, self.lexicon = model, model.lexicon()

    def __missing__(self, word: str) -> float:
        weight = 0.0
        if (matches := self.lexicon.matches(word)) and word not in self.model.innocent:
            weight = max(
                self.model.trust[term][edits] for term, edits in matches.items()
            )
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_LENGTH:
            self[word] = weight
        return weight

    def features(self, text: str) -> list[float]:
        tokens = tokenize(text)
        if not (matched_tokens := set(filter(self.__getitem__, tokens))):
            return [1.0, 0.0, 0.0, 0.0]
        hits = np.array(
            [index for index, token in enumerate(tokens) if token in matched_tokens]
        )
        hit_weights = np.array([self[tokens[hit]] for hit in hits])
        quoted = _quoted_token_mask(tokens)[hits]
        contexts = [
            tokens[max(hit - CUE_WINDOW, 0) : hit + CUE_WINDOW + 1] for hit in hits
        ]
        reported, addressed = (
            ~np.array(list(map(cues.isdisjoint, contexts)))
            for cues in (REPORTED_SPEECH_WORDS, SECOND_PERSON_WORDS)
        )
        mention = QUOTED * quoted + REPORTED * reported
        prefix_sums = np.concatenate(
            [
                [0],
                np.cumsum(
                    hit_weights * (1 - mention + ADDRESSED * (addressed & ~quoted))
                ),
            ]
        )
        window_sums = (
            prefix_sums[hits.searchsorted(hits + HIT_WINDOW, "right")]
            - prefix_sums[hits.searchsorted(hits - HIT_WINDOW)]
        )
        return [
            1.0,
            *np.log1p([window_sums.max(), prefix_sums[-1], hit_weights @ mention]),
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.features(text) for text in texts.to_pylist()], pa.list_(pa.float64())
        )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute one MinHash per text over its word trigrams. Near-duplicates usually share the same value."""
    minhashes = []
    for words in map(bytes.split, texts.cast(pa.binary()).to_pylist()):
        trigrams = map(
            b" ".join, zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
        )
        minhashes.append(min(map(xxhash.xxh3_64_intdigest, trigrams)) >> 1)
    return pa.array(minhashes, pa.int64())


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labeled documents.

    Near-duplicates are removed, since otherwise the rare words in a repeated toxic document would all look toxic.
    """
    doc_labels = (
        labels.dropna()
        .groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "key", "left_semi")
    )
    sampled_docs = docs.join(
        broadcast(doc_labels.orderBy(xxhash64("key"), "key").limit(max_examples)), "key"
    )
    minhash_udf = make_arrow_udf(
        docs.sparkSession, lambda: _compute_minhashes, "bigint"
    )
    sample = checkpoint_and_cleanup(
        sampled_docs.withColumns(
            {"family": minhash_udf("text"), "row": monotonically_increasing_id()}
        )
    )
    representatives = (
        sample.groupBy("family", "toxic")
        .agg(min_by("row", "key").alias("row"))
        .orderBy("family", "toxic")
    )
    return sample.join(
        broadcast(store(representatives.limit(max_examples).select("row"))),
        "row",
        "left_semi",
    ).select("toxic", "text")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in the toxic and clean texts of each batch."""
    for batch in batches:
        total_counts, toxic_counts = Counter(), Counter()
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
            total_counts.update(words := set(tokenize(text)))
            toxic_counts.update(words if toxic else ())
        toxic = np.array([toxic_counts.get(word, 0) for word in total_counts], np.int64)
        clean = np.fromiter(total_counts.values(), np.int64) - toxic
        yield pa.record_batch(
            {
                "word": pa.array(list(total_counts), pa.string()),
                "toxic": toxic,
                "clean": clean,
            }
        )


def _select_toxic_terms(
    vocabulary: DataFrame, vocab_size: int, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Return words significantly associated with toxic texts, directly or by stem, with their smoothed precision.

    The likelihood ratio must be at least ``vocab_size``, which fewer than one word is expected to reach by chance.
    """
    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    is_precise = precision >= max(MIN_PRECISION, base_rate)
    clean_llr = when(
        clean > 0, clean * log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    llr = toxic * log(precision / base_rate) + clean_llr
    smoothed_precision = (toxic + 0.5) / (toxic + clean + 1)

    stems = (concat(substring("word", 1, length), lit("-")) for length in STEM_LENGTHS)
    word_and_stems = explode(array_distinct(array("word", *stems)))
    words = vocabulary.filter(col("word").rlike(r"\p{L}")).withColumn(
        "entry", word_and_stems
    )
    pooled = (
        words.groupBy("entry")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(is_precise)
    )
    entries = pooled.select(
        "entry", llr.alias("surprise"), smoothed_precision.alias("trust")
    )
    significant = words.filter(is_precise).join(
        entries.filter(col("surprise") >= math.log(vocab_size)), "entry"
    )
    word_scores = significant.groupBy("word").agg(
        F.max("surprise").alias("surprise"), F.max("trust").alias("trust")
    )
    return dict(
        word_scores.orderBy(desc("surprise"), "word")
        .limit(max_terms)
        .drop("surprise")
        .collect()
    )


def _estimate_misspelling_weights(
    terms: Mapping[str, float],
    vocabulary: DataFrame,
    base_rate: float,
    max_innocent: int,
) -> tuple[dict[str, tuple[float, ...]], dict[str, int]]:
    """Estimate each term's weight per edit distance from the share of non-term words at that distance that are toxic.

    Also return the benign words among those matches, each with the number of clean texts that contain it.
    """
    prior_model = ToxicityModel.from_terms(terms)

    def find_fuzzy_matches(lexicon: FuzzyLexicon, words: pa.Array) -> pa.Array:
        matches = [
            {} if word in terms else lexicon.matches(word) for word in words.to_pylist()
        ]
        return pa.array(matches, pa.map_(pa.string(), pa.int32()))

    match_udf = make_arrow_udf(
        vocabulary.sparkSession,
        lambda: partial(find_fuzzy_matches, prior_model.lexicon()),
        "map<string,int>",
    )
    fuzzy_matches = checkpoint_and_cleanup(
        vocabulary.withColumn("matches", match_udf("word")).filter("size(matches) > 0")
    )
    is_benign = col("clean") >= col("toxic")
    benign_words = (
        fuzzy_matches.filter(is_benign)
        .orderBy(desc("clean"), "word")
        .limit(max_innocent)
        .select("word", "clean")
    )
    by_distance = fuzzy_matches.select("toxic", "clean", explode("matches")).groupBy(
        "key", "value"
    )
    edit_weights = {
        term: [precision * prior for prior in prior_model.trust[term]]
        for term, precision in terms.items()
    }
    for term, edits, word_count, benign_count in by_distance.agg(
        count("*"), count_if(is_benign)
    ).collect():
        precision = (word_count - benign_count + edit_weights[term][edits]) / (
            word_count + 1
        )
        edit_weights[term][edits] = min(
            max(precision - base_rate, 0) / (1 - base_rate), edit_weights[term][0]
        )
    return {term: tuple(edit_weights[term]) for term in edit_weights}, dict(
        benign_words.collect()
    )


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with a unit Gaussian prior centered on ``PRIOR_WEIGHTS``, using damped Newton steps."""
    weights = prior = np.array(PRIOR_WEIGHTS)
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) + prior - weights
        )
        weights = weights + step / max(1.0, np.abs(step).max())
    return tuple(weights.round(6).tolist())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 40_000,
    max_terms: int = 5_000,
    max_innocent: int = 100_000,
) -> ToxicityModel:
    """Train a model on the documents labeled 1 (toxic) or 0 (clean) in ``labels``.

    Training uses at most ``max_examples`` documents, sampled by key hash. The model holds at most ``max_terms``
    terms and ``max_innocent`` allowlisted words. These limits bound all data that is collected or broadcast.

    Labels with a null key or value are ignored. If a key has several labels, the highest is used. If either class
    has no examples, the model has no terms and always predicts 0.
    """
    examples = _sample_training_examples(
        docs.select(col(key).alias("key"), sanitize_text(text).alias("text")),
        labels.select(
            col(key).alias("key"), (col(label).cast("int") > 0).alias("toxic")
        ),
        max_examples,
    )
    batch_counts = examples.mapInArrow(
        _count_words, "word string, toxic bigint, clean bigint"
    )
    vocabulary = store(
        batch_counts.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    vocab_size, toxic_total, clean_total = vocabulary.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not (toxic_total and clean_total):
        return ToxicityModel({})
    base_rate = toxic_total / (toxic_total + clean_total)
    terms = _select_toxic_terms(vocabulary, vocab_size, base_rate, max_terms)
    edit_weights, allowlist = _estimate_misspelling_weights(
        terms, vocabulary, base_rate, max_innocent
    )
    # Exclude allowlisted words seen in only one clean example, so training sees the false positives expected on new text.
    training_model = ToxicityModel(
        edit_weights,
        frozenset(word for word, doc_count in allowlist.items() if doc_count > 1),
    )
    training_data = examples.select(
        "toxic", training_model.features(docs.sparkSession, "text").alias("features")
    ).toArrow()
    weights = _fit_weights(
        np.stack(training_data["features"].to_numpy()),
        training_data["toxic"].to_numpy(),
    )
    return ToxicityModel(edit_weights, frozenset(allowlist), weights)
