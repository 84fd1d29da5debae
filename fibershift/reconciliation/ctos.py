"""Reconcile source NAPs with target CTOs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
    trim,
)

from fibershift.functions.columns import fill_defaults, first_matching_label
from fibershift.functions.documents import port_count
from fibershift.functions.geo import COORDINATE_COLUMNS
from fibershift.functions.jsontext import json_integer, json_number, json_string
from fibershift.functions.numbers import coerce_numeric
from fibershift.functions.text import NON_ALPHANUMERIC_PATTERN, or_empty
from fibershift.operators.filters import filter_not_null
from fibershift.operators.grouping import count_matches, flag_has_match
from fibershift.operators.ordering import number_rows
from fibershift.operators.ports import explode_cto_splitters
from fibershift.operators.skew import join_salted
from fibershift.plans.calls import deduplicate_calls, filter_get_calls, is_accepted
from fibershift.plans.plant import deduplicate_naps, join_reachable_splitters
from fibershift.plans.target import get_first_cto_per_code, get_project_ctos
from fibershift.reconciliation.positions import has_moved
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import CTOS
from fibershift.sources.responses import scan_json_collection
from fibershift.storage import resolve_output_folder, publish_version


def reconcile_ctos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the CTO for each code in the source or target as missing, unknown, duplicated, moved or matching."""
    inventory = Inventory(spark, data_dir)
    naps = coerce_numeric(
        filter_not_null(inventory["nap"], "codigo"), COORDINATE_COLUMNS
    )
    source = naps.groupBy(col("codigo").alias("name")).agg(
        count("*").alias("source_rows"),
        F.min("id_nap").alias("id_nap"),
        *(min_by(axis, "id_nap").alias(axis) for axis in COORDINATE_COLUMNS),
    )
    target = (
        filter_not_null(get_project_ctos(inventory), "name")
        .groupBy("name")
        .agg(
            count_distinct("id").alias("target_ids"),
            min_by("id", "pos").alias("cto_id"),
            *(
                min_by(axis, "pos").alias(f"target_{axis}")
                for axis in COORDINATE_COLUMNS
            ),
        )
    )
    joined = fill_defaults(
        source.join(target, "name", "full"), {"source_rows": 0, "target_ids": 0}
    )
    status_conditions = {
        "MISSING": col("target_ids") == 0,
        "UNKNOWN": col("source_rows") == 0,
        "DOUBLED": col("target_ids") > 1,
        "MOVED": has_moved(),
    }
    status = first_matching_label(status_conditions, "SAME").alias("status")
    return joined.select(
        "name", "source_rows", "target_ids", "id_nap", "cto_id", status
    )


def reconcile_cto_splitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For CTOs in both systems, return the splitter names whose splitter or port count differs from the source."""
    inventory = Inventory(spark, data_dir)
    naps = deduplicate_naps(inventory).selectExpr("id_nap", "codigo AS nap_code")
    ctos = get_first_cto_per_code(inventory).select("nap_code", "splitters")
    expected = join_reachable_splitters(
        inventory, naps.join(ctos, "nap_code", "left_semi")
    )
    actual = explode_cto_splitters(ctos.join(naps, "nap_code", "left_semi"))
    key_columns = (
        col("nap_code").alias("cto_name"),
        or_empty("splitter_code").alias("splitter_name"),
    )
    combined = expected.select(
        *key_columns, port_count("outlets").alias("expected")
    ).unionByName(
        actual.select(
            *key_columns, coalesce(array_size("ports"), lit(0)).alias("found")
        ),
        allowMissingColumns=True,
    )
    totals = combined.groupBy("cto_name", "splitter_name").agg(
        *(count(side).alias(f"{side}_splitters") for side in ("expected", "found")),
        *(
            coalesce(F.sum(side), lit(0)).alias(f"{side}_ports")
            for side in ("expected", "found")
        ),
    )
    difference_conditions = {
        "MISSING": col("found_splitters") == 0,
        "EXTRA": col("expected_splitters") == 0,
    }
    mismatches = totals.filter(
        "expected_splitters <> found_splitters OR expected_ports <> found_ports"
    )
    return mismatches.withColumn(
        "difference", first_matching_label(difference_conditions, "CHANGED")
    )


def match_key(column: str) -> Column:
    """Normalize a name to lowercase alphanumeric tokens separated by single spaces."""
    return lower(trim(regexp_replace(column, NON_ALPHANUMERIC_PATTERN, " ")))


def match_renamed_ctos(spark: SparkSession, data_dir: str) -> DataFrame:
    """For unmatched NAP codes, suggest CTOs whose names differ only in case, whitespace or punctuation."""
    inventory = Inventory(spark, data_dir)
    nap_codes = inventory["nap"].selectExpr("codigo AS nap_code").distinct()
    ctos = get_first_cto_per_code(inventory).select("nap_code", "cto_id")
    keyed_ctos = ctos.withColumn("match_key", match_key("nap_code")).filter(
        "match_key <> ''"
    )
    candidates = flag_has_match(
        count_matches(keyed_ctos, keyed_ctos, "match_key", "candidates"),
        nap_codes,
        "nap_code",
        "name_taken",
    )
    unmatched = (
        nap_codes.join(ctos, "nap_code", "left_anti")
        .toDF("codigo")
        .withColumn("match_key", match_key("codigo"))
    )
    return join_salted(unmatched, candidates, "match_key", "inner").selectExpr(
        "codigo",
        "nap_code AS cto_name",
        "match_key",
        "cto_id",
        "name_taken",
        "candidates",
    )


def extract_cto_observations(api_log: DataFrame) -> DataFrame:
    """Return one row per CTO record in each successful GET response, with the CTO's ``state`` at that time."""
    records = scan_json_collection(
        filter_get_calls(api_log, CTOS).filter(is_accepted()), "array"
    )
    coordinates = (
        json_number("record", f"$.{axis}").alias(axis) for axis in COORDINATE_COLUMNS
    )
    state = struct(json_string("record", "$.name").alias("name"), *coordinates).alias(
        "state"
    )
    observations = deduplicate_calls(
        records,
        "sent_at",
        "record_no",
        json_integer("record", "$.id").alias("cto_id"),
        state,
    )
    return filter_not_null(observations, "cto_id")


def cto_position_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history of each CTO's name and coordinates, and write it to ``cto_history``.

    Self-joins on row number replace lag/lead windows, so a frequently fetched CTO is spread across many tasks.
    """
    observations = extract_cto_observations(Inventory(spark, data_dir)["api_log"])
    numbered = number_rows(
        observations, ["sent_at", "call_id", "record_no"], "cto_id", size_as="total"
    )
    previous_states = numbered.selectExpr(
        "cto_id", "row_no + 1 AS row_no", "state AS earlier"
    )
    changes = (
        numbered.join(previous_states, ["cto_id", "row_no"], "left")
        .filter("NOT state <=> earlier")
        .drop("earlier")
    )
    version_starts = number_rows(changes, "row_no", "cto_id", "version")
    next_versions = version_starts.selectExpr(
        "cto_id", "version - 1 AS version", "sent_at AS valid_to", "row_no AS next_row"
    )
    versions = version_starts.join(
        next_versions, ["cto_id", "version"], "left"
    ).selectExpr(
        "cto_id",
        "CAST(version AS int) AS version",
        "state.*",
        "sent_at AS valid_from",
        "valid_to",
        "coalesce(next_row, total + 1) - row_no AS sightings",
    )
    return publish_version(
        versions, resolve_output_folder(spark, out_dir) / "cto_history"
    )
