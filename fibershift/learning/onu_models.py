"""Predict an ONU's type from its MAC address and profile.

The model is a rule table that maps each context (a combination of feature values) seen in training to its most
frequent ONU type. Prediction uses the most specific context that has a rule, backing off to more general ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    substring,
    upper,
)

from fibershift.functions.addresses import normalize_mac
from fibershift.operators.grouping import flag_has_match
from fibershift.operators.skew import join_salted
from fibershift.sources.inventory import Inventory
from fibershift.storage import BatchTable, resolve_output_folder, publish_version

# (features, minimum training examples per rule), ordered from most to least specific.
CONTEXTS = (
    (("id_onu_profile", "vendor"), 20),
    (("id_onu_profile", "first_byte"), 1),
    (("id_onu_profile",), 1),
    (("first_byte",), 1),
    ((), 1),
)
RULE_SCHEMA = (
    "level int, context array<string>, predicted_type bigint, confidence double"
)
HOLDOUT_MODULUS = 5


def _context_key(features: tuple[str, ...]) -> Column:
    feature_columns = {
        "id_onu_profile": col("id_onu_profile").cast("string"),
        "vendor": substring(normalize_mac("mac"), 1, 6),
        "first_byte": upper(substring("mac", 1, 2)),
    }
    return array(*(feature_columns[name] for name in features)).cast("array<string>")


def train_rules(train_df: DataFrame) -> DataFrame:
    """Build the rule table from rows labelled with ``actual_type``.

    Training accuracy overestimates how well a rule generalises, so confidence is smoothed with one extra miss.
    """
    contexts = posexplode(
        array(*(_context_key(features) for features, _ in CONTEXTS))
    ).alias("level", "context")
    type_counts_df = (
        train_df.select(contexts, "actual_type")
        .groupBy("level", "context", "actual_type")
        .count()
    )
    rules_df = type_counts_df.groupBy("level", "context").agg(
        min_by("actual_type", struct(-col("count"), "actual_type")).alias(
            "predicted_type"
        ),
        (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
        F.sum("count").alias("examples"),
    )
    min_examples = get(lit([minimum for _, minimum in CONTEXTS]), "level")
    return rules_df.filter(col("examples") >= min_examples).drop("examples")


def apply_rules(reservations_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and ``confidence``, which are null only if the rule table is empty."""
    prediction = struct("predicted_type", "confidence")
    scored_df, candidates = reservations_df, []
    for level, (features, _) in enumerate(CONTEXTS):
        level_rules_df = rules_df.filter(col("level") == level).select(
            "context", prediction.alias(f"guess_{level}")
        )
        if features:
            scored_df = join_salted(
                scored_df.withColumn("context", _context_key(features)),
                level_rules_df,
                "context",
            )
        candidates.append(
            col(f"guess_{level}")
            if features
            else level_rules_df.drop("context").scalar()
        )
    return scored_df.withColumn("guess", coalesce(*candidates)).select(
        *reservations_df.columns, "guess.*"
    )


def infer_onu_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, train: bool = True
) -> DataFrame:
    """Predict the ONU type for unlabelled rows (UNKNOWN) and for a 20% holdout of labelled rows (TEST).

    The model is saved to ``onu_models/rules`` and reused when ``train`` is false. Holdout accuracy is written to
    ``onu_models/accuracy``.
    """
    inventory = Inventory(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir) / "onu_models"
    onu_types_df = inventory["onu_type"].selectExpr("id AS id_onu_type")
    dataset_df = flag_has_match(
        inventory["reservation_onu"], onu_types_df, "id_onu_type", "labelled"
    ).selectExpr(
        "id_reservation_onu",
        f"CASE WHEN NOT labelled THEN 'UNKNOWN' WHEN id_reservation_onu % {HOLDOUT_MODULUS} = 0 THEN 'TEST' "
        "ELSE 'TRAIN' END AS role",
        "if(labelled, id_onu_type, NULL) AS actual_type",
        "id_onu_profile",
        "mac",
    )
    rules_table = BatchTable(folder / "rules", RULE_SCHEMA)
    rules_df = (
        rules_table.append(train_rules(dataset_df.filter("role = 'TRAIN'")))
        if train
        else rules_table.newest(required=True)
    )
    scored_df = apply_rules(dataset_df.filter("role <> 'TRAIN'"), rules_df).drop(
        "id_onu_profile", "mac"
    )
    predictions_df = publish_version(scored_df, folder / "predictions")
    test_df = predictions_df.filter("role = 'TEST'")
    accuracy_df = test_df.selectExpr(
        "count(*) AS rows", "avg(int(predicted_type = actual_type)) AS accuracy"
    )
    publish_version(accuracy_df, folder / "accuracy")
    return predictions_df
