"""Duplicate detection for devices and subscribers in the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    length,
    lower,
    regexp_replace,
    trim,
    when,
)

from fibershift.functions.addresses import NORMALIZED_MAC_PATTERN, normalize_mac
from fibershift.functions.columns import fill_defaults
from fibershift.functions.text import NON_ALPHANUMERIC_PATTERN, fill_template
from fibershift.operators.graph import connected_components
from fibershift.operators.similarity import find_similar_texts
from fibershift.operators.skew import join_children, join_salted
from fibershift.session import truncate_lineage
from fibershift.sources.inventory import Inventory

MIN_PHONE_DIGITS = 7
# An email address or phone number shared by more users than this is treated as a placeholder.
MAX_USERS_PER_CONTACT = 10


def find_duplicate_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized MAC addresses shared by multiple reservations. The target identifies ONUs by MAC."""
    normalized_df = Inventory(spark, data_dir)["reservation_onu"].withColumn(
        "mac_key", normalize_mac("mac")
    )
    return (
        normalized_df.filter(col("mac_key").rlike(NORMALIZED_MAC_PATTERN))
        .groupBy("mac_key")
        .agg(
            count("*").alias("reservations"),
            count_distinct("mac").alias("spellings"),
            count_distinct("id_usuarios").alias("users"),
            F.min("id_reservation_onu").alias("first_reservation"),
            F.max("id_reservation_onu").alias("last_reservation"),
        )
        .filter("reservations > 1")
    )


def build_contact_edges(users_df: DataFrame) -> DataFrame:
    """Build edges from each user to the lowest user id with the same email address or phone number."""
    email = lower(trim("email"))
    phone = regexp_replace("telefono", "[^0-9]", "")
    contact_keys = array(
        when(email.contains("@"), email), when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    contacts_df = users_df.select(
        "id_usuarios", explode(contact_keys).alias("contact")
    ).filter("contact IS NOT NULL")
    contact_stats_df = contacts_df.groupBy("contact").agg(
        count("*").alias("holders"), F.min("id_usuarios").alias("first_holder")
    )
    shared_contacts_df = contact_stats_df.filter(
        col("holders").between(2, MAX_USERS_PER_CONTACT)
    )
    return join_salted(contacts_df, shared_contacts_df, "contact", "inner").select(
        "id_usuarios", "first_holder"
    )


def cluster_duplicate_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users transitively linked by shared emails or phone numbers, using the lowest user id as cluster id."""
    users_df = Inventory(spark, data_dir)["usuarios"]
    components_df = connected_components(
        build_contact_edges(users_df)
    ).withColumnRenamed("node", "id_usuarios")
    clusters_df = components_df.groupBy("component").agg(
        F.min("id_usuarios").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members_df = join_salted(components_df, clusters_df, "component").drop("component")
    all_users_df = join_salted(
        users_df.select("id_usuarios"), members_df, "id_usuarios"
    )
    return fill_defaults(
        all_users_df, {"cluster_id": col("id_usuarios"), "cluster_size": 1}
    )


def approx_similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with near-duplicate names and addresses, ignoring case and punctuation.

    Texts are deduplicated before the similarity search, and users with identical text are always paired.
    """
    users_df = Inventory(spark, data_dir)["usuarios"].filter("direccion <> ''")
    normalized_text = regexp_replace(
        lower(fill_template("{nombre}{apellido}{direccion}")),
        NON_ALPHANUMERIC_PATTERN,
        "",
    )
    user_texts_df = truncate_lineage(
        users_df.select("id_usuarios", normalized_text.alias("text"))
    ).filter("length(text) >= 3")
    distinct_texts_df = truncate_lineage(
        user_texts_df.groupBy("text").agg(
            F.min("id_usuarios").alias("id"), count("*").alias("users")
        )
    )
    exact_matches_df = distinct_texts_df.filter("users > 1").selectExpr(
        "text AS text_a", "text AS text_b", "1D AS similarity"
    )
    pairs_df = find_similar_texts(distinct_texts_df).unionByName(exact_matches_df)
    for side in "ab":
        pairs_df = join_children(
            pairs_df,
            user_texts_df.toDF(side, f"text_{side}"),
            f"text_{side}",
            side,
            "inner",
        )
    return pairs_df.filter("text_a <> text_b OR a < b").selectExpr(
        "least(a, b) AS user_a", "greatest(a, b) AS user_b", "similarity"
    )
