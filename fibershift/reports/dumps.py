"""Export target records to CSV with all their fields, including those not declared in a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, map_keys

from fibershift.functions.jsoncells import (
    RawNumber,
    as_written,
    explode_page_records,
    to_plain_decimal,
)
from fibershift.operators.ordering import number_rows
from fibershift.operators.projects import NO_PROJECT_WARNING
from fibershift.run import Run
from fibershift.session import create_small_df
from fibershift.sinks.audit_log import RunLog
from fibershift.sinks.csv_files import RECORD_ORDER, read_cells, sink_csv_dynamic
from fibershift.sinks.transport import Transport
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import CTOS, ONUS, Resource
from fibershift.sources.rest import RecordedPagesTransport, get_logged_list_responses
from fibershift.sources.snapshots import FetchError, fetch_pages
from fibershift.storage import resolve_output_folder

HEADER_SCHEMA = (
    "column_no int, column_name string, present bigint, filled bigint, nested boolean"
)
CELL_SCHEMA = "record_no bigint, field string, value string"
# ONU fields that are always serialized as JSON, so a null is written as the literal "null".
JSON_FIELDS = ("ports", "sensors")


def _export_fetched(
    spark: SparkSession, data_dir: str, run: Run, resource: Resource
) -> DataFrame:
    output_folder = resolve_output_folder(spark, run.out_dir)
    report_name = f"fetched_{resource.name}_{run.stamp}"
    pages = get_logged_list_responses(
        Inventory(spark, data_dir)["api_log"], resource
    ).withColumnRenamed("call_id", "page")
    header = sink_csv_dynamic(
        (output_folder / "report_rows" / report_name).store(
            explode_page_records(pages)
        ),
        output_folder / "reports" / report_name,
    )
    return create_small_df(
        spark,
        [(column_no, *column) for column_no, column in enumerate(header, 1)],
        HEADER_SCHEMA,
    )


def export_dynamic_records(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Export all fields of every ONU record fetched by earlier runs to CSV, and return per-column statistics."""
    return _export_fetched(spark, data_dir, run, ONUS)


def export_fetched_ctos(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Export all fields of every CTO record fetched by earlier runs to CSV, and return per-column statistics."""
    return _export_fetched(spark, data_dir, run, CTOS)


def _format_spreadsheet_cell(key: str, value: object) -> str:
    """Format a value for the provider's spreadsheets: numbers as plain decimals, true as 1, false as an empty string."""
    if isinstance(value, RawNumber):
        return to_plain_decimal(value)
    if isinstance(value, bool):
        return "1" if value else ""
    return "null" if value is None and key in JSON_FIELDS else as_written(key, value)


def dump_live_onus(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    transport: Transport | None = None,
    paging: str | None = None,
) -> DataFrame:
    """Fetch the current project's ONUs, export all their fields to CSV, and return the cells read back from the output.

    ``paging`` is the pagination query template, with a ``{page}`` placeholder. Without a transport, the list responses
    logged by earlier runs are replayed as pages.
    """
    inventory = Inventory(spark, data_dir)
    output_folder = resolve_output_folder(spark, run.out_dir)
    log, report_name, transport = (
        RunLog(output_folder, run.time),
        f"live_onus_{run.stamp}",
        transport or run.transport,
    )
    if inventory.project_id is None:
        log.warn("dump_live_onus", f"{NO_PROJECT_WARNING} No ONUs were fetched.")
        return create_small_df(spark, [], CELL_SCHEMA)

    def fetch_records() -> DataFrame:
        path = ONUS.path(inventory.project_id)
        response_folder = output_folder / "fetched" / ONUS.name
        if transport is None:
            replay_transport = RecordedPagesTransport(inventory["api_log"], ONUS)
            pages = fetch_pages(
                path,
                replay_transport,
                response_folder,
                "page={page}",
                replay_transport.pages.count(),
            )
        else:
            pages = fetch_pages(path, transport, response_folder, paging)
            if (
                non_array_page := pages.filter(~col("body").rlike(r"^\s*\["))
                .select("path")
                .first()
            ):
                raise FetchError(
                    f"The reply to {non_array_page.path} is no list of ONUs."
                )
        return explode_page_records(pages, _format_spreadsheet_cell)

    records = (output_folder / "report_rows" / report_name).store(fetch_records)
    report_folder = output_folder / "reports" / report_name
    if not (header := sink_csv_dynamic(records, report_folder)):
        log.warn(
            "dump_live_onus",
            "The target holds no ONU with any field. Nothing was written.",
        )
        return create_small_df(spark, [], CELL_SCHEMA)
    log.note("dump_live_onus", run.stamp, path=report_folder.path)
    record_fields = records.select(*RECORD_ORDER, map_keys("cells").alias("own"))
    numbered = number_rows(record_fields, RECORD_ORDER, name="record_no")
    written_records = numbered.join(
        read_cells(report_folder, [column.column_name for column in header]),
        "record_no",
    )
    cells = written_records.withColumn("field", explode("own"))
    return cells.select(
        "record_no",
        "field",
        coalesce(col("cells")[col("field")], lit("")).alias("value"),
    )
