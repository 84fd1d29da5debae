"""Parse records from the target API's JSON responses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    try_variant_get,
    when,
)

from fibershift.functions.columns import first_matching_label
from fibershift.functions.jsontext import (
    json_elements,
    json_fields,
    json_integer,
    json_text,
    with_parsed_json,
)
from fibershift.plans.calls import (
    deduplicate_calls,
    filter_get_calls,
    is_accepted,
    posts,
)
from fibershift.session import run_concurrently
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import RESOURCES, WIFI_RADIO_API_SCHEMA, Resource
from fibershift.sources.schemas import TARGET_TABLES
from fibershift.storage import resolve_output_folder, publish_version

# JSON paths that may hold a response's record array, in order of precedence.
ENVELOPE_JSON_PATHS = {"array": "$", "items": "$.items", "content": "$.content"}
# Fields used as a record's human-readable label, in order of preference.
LABEL_FIELDS = ("name", "model", "ipAddress", "vid")
RECORD_COLUMNS = {
    name: sql_type
    for schema in TARGET_TABLES.values()
    for name, sql_type in schema.columns.items()
    if name not in ("pos", "project_id")
}
API_FIELD_NAMES = {"input_port_id": "input", "output_port_id": "output"}
API_FIELD_TYPES = {
    "router_service": f"struct<wifi:struct<wifi2G:{WIFI_RADIO_API_SCHEMA},wifi5G:{WIFI_RADIO_API_SCHEMA}>>"
}


def parse_envelopes(responses_df: DataFrame) -> DataFrame:
    """Add each body's ``envelope`` type and ``records`` array; both are null if the body cannot be parsed."""
    record_arrays = {
        name: json_elements("_body", path) for name, path in ENVELOPE_JSON_PATHS.items()
    }
    record_arrays["object"] = when(json_fields("_body").isNotNull(), array("_body"))
    envelope = first_matching_label(
        {name: records.isNotNull() for name, records in record_arrays.items()}
    )
    parsed_df = with_parsed_json(responses_df, "body", "_body")
    return parsed_df.withColumns(
        {"envelope": envelope, "records": coalesce(*record_arrays.values())}
    ).drop("_body")


def scan_json_collection(
    responses_df: DataFrame, envelope: str | None = None
) -> DataFrame:
    """Explode each ``body`` into ``record`` rows with a zero-based ``record_no``, optionally filtered by envelope type."""
    parsed_df = parse_envelopes(responses_df).drop("body")
    if envelope is not None:
        parsed_df = parsed_df.filter(col("envelope") == envelope)
    return parsed_df.select(
        "*", posexplode("records").alias("record_no", "record")
    ).drop("records")


def build_record_columns(column_names: Iterable[str]) -> list[Column]:
    """Build expressions that extract snapshot columns from the camelCase API fields in ``record``."""

    def extract_field(name: str) -> Column:
        first_word, *remaining_words = API_FIELD_NAMES.get(name, name).split("_")
        json_path = (
            "$." + first_word + "".join(word.title() for word in remaining_words)
        )
        if name == "id":
            return json_integer("record", json_path)
        sql_type = RECORD_COLUMNS[name]
        return try_variant_get(
            "record", json_path, API_FIELD_TYPES.get(name, sql_type)
        ).cast(sql_type)

    return [extract_field(name).alias(name) for name in column_names]


def to_snapshot_schema(
    records_df: DataFrame, resource: Resource, pos: Column, project_id: int | None
) -> DataFrame:
    """Project records onto the schema of the resource's snapshot table."""
    snapshot_columns = TARGET_TABLES[resource.snapshot].columns
    record_columns = build_record_columns(
        name for name in snapshot_columns if name in RECORD_COLUMNS
    )
    metadata_columns = [
        pos.cast("long").alias("pos"),
        lit(project_id).cast("long").alias("project_id"),
    ]
    return records_df.select(*metadata_columns, *record_columns).select(
        *snapshot_columns
    )


def parse_created_records(
    log_df: DataFrame, resource: Resource | None = None
) -> DataFrame:
    """Return accepted POST calls with the parsed response as ``record`` and its ``target_id`` (null if unparseable)."""
    parsed_df = with_parsed_json(
        posts(log_df, resource).filter(is_accepted()), "body", "record"
    )
    return parsed_df.withColumn("target_id", json_integer("record", "$.id"))


def parse_target_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the target's records and their positions from the logged GET responses.

    Writes typed records to ``records``, partitioned by collection, and unparseable bodies to ``unreadable_replies``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    responses_df = deduplicate_calls(
        filter_get_calls(Inventory(spark, data_dir)["api_log"]).filter(is_accepted()),
        "resource",
        "body",
    )
    malformed_df = (
        parse_envelopes(responses_df)
        .filter("envelope IS NULL")
        .select(*responses_df.columns)
    )
    is_known_resource = col("resource").isin([resource.name for resource in RESOURCES])
    lineage_columns = ("call_id", "record_no", "resource", "envelope")
    records_df = scan_json_collection(responses_df).select(
        *lineage_columns,
        coalesce(*(json_text("record", f"$.{name}") for name in LABEL_FIELDS)).alias(
            "label"
        ),
        *build_record_columns(RECORD_COLUMNS),
        when(is_known_resource, col("resource")).otherwise("other").alias("collection"),
    )
    published_df, _ = run_concurrently(
        spark,
        lambda: publish_version(records_df, output_folder / "records", ["collection"]),
        lambda: publish_version(malformed_df, output_folder / "unreadable_replies"),
    )
    return published_df.select(*lineage_columns, "id", "label")
