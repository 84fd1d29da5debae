"""Reconcile the activations expected from the source with those recorded in the API call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from fibershift.functions.columns import first_matching_label
from fibershift.loads.activations import count_terminals_per_user
from fibershift.operators.grouping import count_matches
from fibershift.plans.calls import (
    deduplicate_calls,
    is_accepted,
    agg_latest_call,
    posts,
)
from fibershift.plans.subscribers import accounts
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import ACTIVATIONS


def _count_expected_per_user(inventory: Inventory) -> DataFrame:
    """Count each user's expected activations as terminals times accounts, without materializing the combinations."""
    users = inventory["usuarios"].join(
        count_terminals_per_user(inventory), "id_usuarios"
    )
    return count_matches(
        users, accounts(inventory), "id_usuarios", "accounts"
    ).selectExpr(
        "n_cliente AS contract",
        "terminals * greatest(accounts, 1) AS due",
        "held * greatest(accounts, 1) AS held",
    )


def reconcile_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and accepted activation counts per contract number to find missing or excess activations."""
    inventory = Inventory(spark, data_dir)
    activation_posts = posts(inventory["api_log"], ACTIVATIONS)
    calls = deduplicate_calls(
        activation_posts, col("ref").alias("contract"), "sent_at", "status"
    )
    combined = _count_expected_per_user(inventory).unionByName(
        calls, allowMissingColumns=True
    )
    totals = combined.groupBy("contract").agg(
        count("due").alias("users"),
        coalesce(F.sum("due"), lit(0)).alias("expected"),
        coalesce(F.sum("held"), lit(0)).alias("held"),
        count("call_id").alias("attempts"),
        count_if(is_accepted()).alias("accepted"),
        agg_latest_call("status")["status"].alias("last_status"),
    )
    expected = col("expected")
    accepted = col("accepted")
    status_conditions = {
        "UNKNOWN": expected == 0,
        "SURPLUS": accepted > expected,
        "COMPLETE": accepted == expected,
        "PARTIAL": accepted > 0,
        "FAILED": col("attempts") > 0,
    }
    return totals.withColumn(
        "status", first_matching_label(status_conditions, "NOT_SENT")
    )
