"""Queries that run each corpus operator on a full table from a data directory, using production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Long outputs are reported as digests.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, octet_length, sha2, size

from fibershift.llm.byte_bpe import ByteBpe
from fibershift.llm.embedding_dedup import find_near_duplicate_vectors
from fibershift.llm.html_text import main_texts
from fibershift.llm.jaccard import JaccardJoin, SimilarityConfig
from fibershift.llm.katz import KatzModel
from fibershift.llm.line_dedup import dedup_lines
from fibershift.llm.packing import tokenize_into_pieces, pack_pieces
from fibershift.llm.quality import assess_quality
from fibershift.llm.toxicity import ToxicityModel, fit_toxicity_model
from fibershift.llm.warc import WarcArchive, warc_field
from fibershift.llm.words import build_word_blocks

NUM_FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def get_duckdb_sql(name: str) -> str:
    """Load the DuckDB query for the SQL-expressible part of a result. It expects views named after the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC-32 of its ID. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the test fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~in_fold(TOXICITY_TEST_FOLD)))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence, with a checksum of its token IDs."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its duplicate group, and whether it is retained."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token IDs and the decoded bytes."""
    bpe = ByteBpe.from_rank_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")
    return bpe.decode(encoded_df).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Return each document's log10 probability under Katz and unigram models trained on four of the five folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    blocks = build_word_blocks(docs, "doc_id", mark=is_held_out)
    model = KatzModel.train(blocks.filter("NOT marked"), order)
    return model.score(blocks).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.estimator.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, using as few as the packing algorithm can find."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, the number dropped as duplicates of earlier lines, and a digest of the rest."""
    deduplicated_df = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.85 over four-word shingles."""
    join = JaccardJoin(
        read_table(spark, data_dir, "documents"),
        "doc_id",
        similarity=SimilarityConfig(4, 0.85),
    )
    return join.components().withColumnRenamed("key", "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = train_toxicity_model(docs, data_dir).score(docs)
    return scored_df.select(
        "doc_id", in_fold(TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its distances to the nearest language profile, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return assess_quality(docs).drop("text", "lang")


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and return the metadata of the records reconstructed from it."""
    records = (
        WarcArchive(spark, archive_dir)
        .add_pages(read_table(spark, data_dir, "pages"))
        .records()
    )
    return records.select(
        warc_field("record", "Page-ID").cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        warc_field("record", "WARC-Type").alias("record_type"),
        warc_field("record", "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return main_texts(read_table(spark, data_dir, "pages"))
