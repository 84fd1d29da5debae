"""Near-duplicate text detection using the Jaccard similarity of character trigrams.

MinHash LSH generates candidate pairs, whose similarity is then computed exactly. Only small buckets are self-joined
directly. Large buckets, such as all residents of one tower block, use prefix filtering on their rarest trigrams, which
loses no qualifying pairs (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    arrow_udf,
    col,
    count,
    explode,
    least,
    lit,
    regexp_extract_all,
    row_number,
    size,
)

from fibershift.operators.skew import join_salted, disable_broadcast
from fibershift.session import truncate_lineage, get_parallelism

# With 20 bands of 7 hashes, recall is 99% for pairs exactly at the threshold and higher above it.
SIMILARITY_THRESHOLD = 0.8
BANDS, HASHES_PER_BAND = 20, 7
MINHASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(
        2**63, size=(BANDS, HASHES_PER_BAND), dtype=np.uint64
    )
    * 2
    + 1
)
MAX_SMALL_BUCKET_SIZE = 16
BITS_PER_CHARACTER = np.uint64(21)


def grams(text_col: str) -> Column:
    """Return the distinct code point trigrams of a text column, which must not contain line breaks."""
    return array_distinct(regexp_extract_all(text_col, lit("(?=(...))."), 1))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for multiplier in MINHASH_MULTIPLIERS[0, :2]:
        values = values * multiplier
        values ^= values >> np.uint64(32)
    return values


def _compute_lsh_bucket_keys(batch: pa.Array) -> pa.Array:
    """Compute one LSH bucket key per band for each text. Texts must have at least three characters."""
    texts = batch.to_pylist()
    code_points = np.frombuffer(
        "".join([*texts, "  "]).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    trigrams = (
        (code_points[:-2] << BITS_PER_CHARACTER | code_points[1:-1])
        << BITS_PER_CHARACTER
    ) | code_points[2:]
    lengths = np.array([len(text) for text in texts], np.int64)
    end_offsets = np.cumsum(lengths)
    hashes = _mix_hashes(
        np.delete(trigrams, np.concatenate([end_offsets - 2, end_offsets - 1]))
    )
    start_offsets = np.cumsum(lengths - 2) - (lengths - 2)
    bucket_keys = np.zeros((len(texts), BANDS), np.uint64)
    for band, multipliers in enumerate(MINHASH_MULTIPLIERS):
        for multiplier in multipliers:
            bucket_keys[:, band] += np.minimum.reduceat(
                hashes * multiplier, start_offsets
            )
    return pa.FixedSizeListArray.from_arrays(
        bucket_keys.view(np.int64).ravel(), BANDS
    ).cast(pa.list_(pa.int64()))


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return ``id``, ``bucket`` and the bucket size (``members``) for buckets with more than one text."""
    bucket_keys = arrow_udf(_compute_lsh_bucket_keys, "array<bigint>")("text")
    repartitioned = texts.repartition(get_parallelism(texts.sparkSession), "id")
    entries = truncate_lineage(
        repartitioned.select("id", bucket_keys.alias("keys"))
    ).select("id", explode("keys").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    return join_salted(entries, disable_broadcast(bucket_sizes), "bucket", "inner")


def _prefix_filter_large_buckets(
    bucket_members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return same-bucket pairs that share a trigram early enough, in rarest-first order, to reach the threshold."""
    trigrams = join_salted(bucket_members, texts, "id").select(
        "bucket", "id", grams("text").alias("grams")
    )
    trigrams = trigrams.select(
        "bucket", "id", size("grams").alias("size"), explode("grams").alias("gram")
    )
    frequencies = trigrams.groupBy("bucket", "gram").agg(count("*").alias("holders"))
    rarity_rank = row_number().over(
        Window.partitionBy("bucket", "id").orderBy("holders", "gram")
    )
    with_frequencies = join_salted(
        trigrams, disable_broadcast(frequencies), ["bucket", "gram"], "inner"
    )
    ranked = with_frequencies.withColumn("rest", col("size") - rarity_rank + 1)
    prefix_trigrams = ranked.filter(
        (col("holders") > 1) & (col("rest") / col("size") >= SIMILARITY_THRESHOLD)
    )
    max_overlap = least("a.rest", "b.rest")
    can_reach_threshold = (
        max_overlap / (col("a.size") + col("b.size") - max_overlap)
        >= SIMILARITY_THRESHOLD
    )
    return _build_candidate_pairs(
        prefix_trigrams, ["bucket", "gram"], can_reach_threshold
    )


def _build_candidate_pairs(
    entries: DataFrame, on: list[str], condition: Column | str = "true"
) -> DataFrame:
    pairs = (
        entries.alias("a")
        .join(disable_broadcast(entries).alias("b"), on)
        .filter("a.id < b.id")
        .filter(condition)
    )
    return pairs.selectExpr("a.id AS id_a", "b.id AS id_b")


def find_similar_texts(
    texts: DataFrame, max_small_bucket: int = MAX_SMALL_BUCKET_SIZE
) -> DataFrame:
    """Return similar pairs (``text_a``, ``text_b``, exact Jaccard ``similarity``) of distinct (``id``, ``text``) rows."""
    bucket_members = truncate_lineage(_find_shared_buckets(texts))
    candidates = _build_candidate_pairs(
        bucket_members.filter(col("members") <= max_small_bucket), ["bucket"]
    )
    large_buckets = bucket_members.filter(col("members") > max_small_bucket)
    if not large_buckets.isEmpty():
        candidates = candidates.unionByName(
            _prefix_filter_large_buckets(large_buckets, texts)
        )
    pairs = candidates.distinct()
    for suffix in "ab":
        pairs = join_salted(
            pairs,
            texts.selectExpr(f"id AS id_{suffix}", f"text AS text_{suffix}"),
            f"id_{suffix}",
        )
    trigram_sets = pairs.select(
        "text_a", "text_b", grams("text_a").alias("a"), grams("text_b").alias("b")
    )
    # Wrapping this in explode stops Catalyst from inlining the trigram extraction into the join condition.
    similarity = explode(
        array(size(array_intersect("a", "b")) / size(array_union("a", "b")))
    )
    return trigram_sets.select(
        "text_a", "text_b", similarity.alias("similarity")
    ).filter(col("similarity") >= SIMILARITY_THRESHOLD)
