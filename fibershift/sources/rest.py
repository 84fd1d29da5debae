"""Key-based lookups against the target's REST API."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, concat_ws, lit, when

from fibershift.functions.columns import first_matching_label
from fibershift.functions.documents import document
from fibershift.functions.jsontext import json_elements, json_integer, with_parsed_json
from fibershift.functions.text import fill_template, form_encode
from fibershift.operators.grouping import last_per_key
from fibershift.operators.ordering import number_rows
from fibershift.operators.skew import join_salted
from fibershift.plans.calls import deduplicate_calls, filter_get_calls, is_accepted
from fibershift.plans.subscribers import plans
from fibershift.sinks.transport import Transport
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import CTOS, PACKAGES, Resource
from fibershift.sources.responses import scan_json_collection
from fibershift.storage import Folder, resolve_output_folder, publish_version


def _join_responses(requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Join ``status`` and ``body`` to requests on ``doc_key``; unmatched requests get a 200 with an empty JSON array."""
    joined_df = join_salted(requests_df, responses_df, "doc_key")
    body = when(col("status").isNull(), "[]").otherwise(col("body"))
    return joined_df.withColumns(
        {"status": coalesce("status", lit(200)), "body": body, "error": document(None)}
    )


@dataclass(frozen=True)
class ReplayTransport:
    """A transport that replays the latest accepted response logged for each ``doc_key``, or an empty JSON array."""

    log: DataFrame
    resource: Resource

    def exchange(self, requests_df: DataFrame) -> DataFrame:
        latest_df = last_per_key(
            filter_get_calls(self.log, self.resource).filter(is_accepted()),
            "ref",
            ["sent_at", "call_id"],
        )
        return _join_responses(
            requests_df, latest_df.selectExpr("ref AS doc_key", "status", "body")
        )


def get_logged_list_responses(log_df: DataFrame, resource: Resource) -> DataFrame:
    """Return ``call_id`` and ``body`` of accepted GET calls whose response is a valid, non-empty JSON array."""
    parsed_df = with_parsed_json(
        filter_get_calls(log_df, resource).filter(is_accepted()), "body", "parsed"
    )
    return deduplicate_calls(
        parsed_df.filter(array_size(json_elements("parsed")) > 0), "body"
    )


class RecordedPagesTransport:
    """A transport that serves the results of ``get_logged_list_responses`` as pages, ordered by ``call_id``."""

    def __init__(self, log_df: DataFrame, resource: Resource):
        self.pages = number_rows(get_logged_list_responses(log_df, resource), "call_id")

    def exchange(self, requests_df: DataFrame) -> DataFrame:
        return _join_responses(
            requests_df,
            self.pages.selectExpr(
                "string(row_no - 1) AS doc_key", "200 AS status", "body"
            ),
        )


def scan_rest(
    keys_df: DataFrame,
    path_template: str,
    transport: Transport,
    responses_folder: Folder,
) -> DataFrame:
    """Send one GET request per distinct key, then store and return the raw responses.

    The columns of ``keys_df`` are form-encoded into the template's ``{column}`` placeholders. Keys containing a null
    are skipped. A failed request sets ``error`` on its row instead of raising.
    """
    request_columns = {
        "method": lit("GET"),
        "path": fill_template(path_template, form_encode),
        "request": document(None),
        "doc_key": concat_ws("/", *keys_df.columns),
    }
    return publish_version(
        transport.exchange(keys_df.dropna().distinct().withColumns(request_columns)),
        responses_folder,
    )


def fetch_ctos_by_name(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transport: Transport | None = None,
    project_id: int | None = None,
) -> DataFrame:
    """Look up each NAP code in the target's CTOs. If no transport is given, replay responses from earlier runs."""
    inventory = Inventory(spark, data_dir)
    responses_df = scan_rest(
        inventory["nap"].select("codigo"),
        CTOS.path(project_id) + "?CTOName={codigo}",
        transport or ReplayTransport(inventory["api_log"], CTOS),
        resolve_output_folder(spark, out_dir) / "fetched" / "ctos_by_name",
    )
    parsed_df = with_parsed_json(responses_df, "body", "found").withColumn(
        "records", array_size(json_elements("found"))
    )
    record_count = col("records")
    return parsed_df.select(
        "codigo",
        col("path").alias("request_path"),
        first_matching_label(
            {"UNREADABLE": record_count.isNull(), "NOT_FOUND": record_count == 0},
            "FOUND",
        ).alias("outcome"),
        "records",
        json_integer("found", "$[0].id").alias("cto_id"),
    )


def fetch_packages_by_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Look up the target package for each reservation by plan name, sending one request per distinct plan."""
    inventory = Inventory(spark, data_dir)
    reservation_plans_df = join_salted(
        inventory["reservation_onu"], plans(inventory), "id_onu_profile"
    )
    responses_df = scan_rest(
        reservation_plans_df.select("plan"),
        PACKAGES.path() + "?name={plan}",
        transport or ReplayTransport(inventory["api_log"], PACKAGES),
        resolve_output_folder(spark, out_dir) / "fetched" / "packages_by_plan",
    )
    first_match_df = scan_json_collection(responses_df, "content").filter(
        "record_no = 0"
    )
    packages_df = first_match_df.select(
        "plan", json_integer("record", "$.id").alias("package_id")
    )
    return join_salted(
        reservation_plans_df.select("id_reservation_onu", "plan"), packages_df, "plan"
    )
