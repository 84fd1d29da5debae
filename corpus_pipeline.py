"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the full output of the previous one. Every stage but the last preserves its input columns,
including extra columns with any name. Texts are never truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, struct

from fibershift.llm.frames import store
from fibershift.llm.jaccard import drop_near_duplicates
from fibershift.llm.line_dedup import dedup_lines
from fibershift.llm.quality import assess_quality
from fibershift.llm.queries import build_packing_plan, read_table, train_toxicity_model
from fibershift.storage import resolve_output_folder


def _nest_other_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the rest in a struct, so that an operator's output cannot overwrite them."""
    other_columns = [docs[f"`{name}`"] for name in docs.columns if name not in columns]
    return docs.select(*columns, struct(*other_columns).alias("others"))


def _unnest_other_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    nested_names = nested_df.schema["others"].dataType.names
    return nested_df.select(
        *(
            col("others")[name].alias(name) if name in nested_names else name
            for name in docs.columns
        )
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or match no corpus language. Duplicate rows get the same result."""
    return _unnest_other_columns(
        assess_quality(_nest_other_columns(docs, "text", "lang")).filter("kept"), docs
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. If there are no labels, all documents are kept.
    """
    return _unnest_other_columns(
        train_toxicity_model(docs, sf_dir)
        .score(_nest_other_columns(docs, "text"))
        .filter("predicted = 0"),
        docs,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document and recompute ``n_chars``. Rows are kept even if left empty."""
    deduped_df = _unnest_other_columns(
        dedup_lines(_nest_other_columns(docs, "doc_id", "text")), docs
    )
    return deduped_df.withColumn("n_chars", char_length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a sequence. A null or empty text is one EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, each reading the previous stage's Parquet output.

    Rerunning with the same ``out_dir`` resumes an interrupted run after its last committed stage.
    """
    out_folder = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_folder = out_folder / f"{stage_number}-{name}"
        docs = (
            spark.read.parquet(stage_folder.path)
            if stage_folder.committed()
            else store(stage(spark, docs, sf_dir), (), stage_folder)
        )
    return docs
