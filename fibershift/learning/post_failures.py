"""Estimate the probability that a POST request will fail, before it is sent.

Rejections by the target system correlate with a request's shape: which fields are null, empty, zero or negative.
The model is a table of failure rates per resource and shape. To avoid overfitting rare shapes, each rate is
smoothed towards its resource's rate, which is in turn smoothed towards the overall rate.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
)

from fibershift.functions.clock import as_utc
from fibershift.functions.text import or_empty
from fibershift.operators.joins import join_left_chain
from fibershift.operators.skew import join_salted
from fibershift.plans.calls import deduplicate_calls, is_accepted, posts
from fibershift.session import truncate_lineage
from fibershift.sources.inventory import Inventory
from fibershift.storage import BatchTable, resolve_output_folder, publish_version

TRAIN_BEFORE = datetime(2024, 3, 14, tzinfo=timezone.utc)
# Smoothing weight of the prior, as a pseudo-count of requests.
PRIOR_POSTS = 10
# Matches a key followed by null, an empty string or array, zero, or a minus sign.
SHAPE_FIELD_PATTERN = r'"\w+"\s*:\s*(?:null|""|\[\s*\]|0(?![.0-9]*[1-9])|-)'
# A null shape marks a resource-level rate, and a null resource marks the overall rate.
RATE_SCHEMA = "resource string, shape string, observed double, probability double"


def request_shape() -> Column:
    """Return the null, empty, zero and negative fields of ``request`` as a sorted, comma-separated string.

    The result contains no names, addresses or secrets.
    """
    fields = regexp_extract_all(or_empty("request"), lit(SHAPE_FIELD_PATTERN), 0)
    return regexp_replace(
        array_join(sort_array(array_distinct(fields)), ","), r"\s+", ""
    )


def train_rates(train_df: DataFrame) -> DataFrame:
    """Compute observed and smoothed failure rates from requests with ``resource``, ``shape`` and ``failed``."""
    shape_counts_df = truncate_lineage(
        train_df.groupBy("resource", "shape").agg(
            count("*").alias("posts"), count_if("failed").alias("failures")
        )
    )
    post_count = F.sum("posts")
    failure_count = F.sum("failures")

    def build_rate_columns(prior: Column) -> list[Column]:
        smoothed = (failure_count + PRIOR_POSTS * prior) / (post_count + PRIOR_POSTS)
        return [
            (failure_count / post_count).alias("observed"),
            coalesce(smoothed, prior).alias("probability"),
        ]

    overall_df = shape_counts_df.agg(*build_rate_columns(lit(0.5)))
    with_overall_prior_df = shape_counts_df.withColumn(
        "prior", overall_df.select("probability").scalar()
    )
    per_resource_df = with_overall_prior_df.groupBy("resource").agg(
        *build_rate_columns(F.max("prior"))
    )
    with_resource_prior_df = join_salted(
        shape_counts_df,
        per_resource_df.selectExpr("resource", "probability AS prior"),
        "resource",
    )
    per_shape_df = with_resource_prior_df.groupBy("resource", "shape").agg(
        *build_rate_columns(F.max("prior"))
    )
    return per_shape_df.unionByName(
        per_resource_df, allowMissingColumns=True
    ).unionByName(overall_df, allowMissingColumns=True)


def apply_rates(requests_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add the failure ``probability`` and, for comparison, the resource's unsmoothed failure rate as ``baseline``."""
    overall_df = rates_df.filter("resource IS NULL")
    per_shape_df = rates_df.selectExpr("resource", "shape", "probability AS of_shape")
    per_resource_df = rates_df.filter("shape IS NULL").selectExpr(
        "resource", "observed", "probability AS of_resource"
    )
    return join_left_chain(
        requests_df,
        [(per_shape_df, ["resource", "shape"]), (per_resource_df, "resource")],
    ).select(
        *requests_df.columns,
        coalesce(
            "of_shape", "of_resource", overall_df.select("probability").scalar()
        ).alias("probability"),
        coalesce("observed", overall_df.select("observed").scalar()).alias("baseline"),
    )


def predict_post_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train: bool = True,
    cutoff: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train on POST requests sent before ``cutoff`` and predict the failure probability of the remaining ones.

    The model is saved to ``post_failures/rates`` and reused when ``train`` is false. The mean squared errors of the
    model and the baseline are written to ``post_failures/errors``.
    """
    folder = resolve_output_folder(spark, out_dir) / "post_failures"
    posts_df = posts(Inventory(spark, data_dir)["api_log"])
    is_before_cutoff = col("sent_at") < lit(as_utc(cutoff))
    train_df, test_df = (
        deduplicate_calls(
            posts_df.filter(condition),
            "resource",
            request_shape().alias("shape"),
            (~is_accepted()).alias("failed"),
        )
        for condition in (is_before_cutoff, ~is_before_cutoff)
    )
    rates_table = BatchTable(folder / "rates", RATE_SCHEMA)
    rates_df = (
        rates_table.append(train_rates(train_df))
        if train
        else rates_table.newest(required=True)
    )
    scored_df = publish_version(apply_rates(test_df, rates_df), folder / "predictions")
    errors_df = scored_df.selectExpr(
        "count(*) AS posts",
        "avg(pow(probability - int(failed), 2)) AS model_error",
        "avg(pow(baseline - int(failed), 2)) AS baseline_error",
    )
    publish_version(errors_df, folder / "errors")
    return scored_df.select("call_id", "resource", "failed", "probability")
