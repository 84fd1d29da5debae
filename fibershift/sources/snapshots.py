"""Fetch full collections from the target API into snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_distinct,
    count_if,
    sha2,
    shiftleft,
    struct,
    when,
)

from fibershift.operators.grouping import union_all
from fibershift.operators.projects import get_first_project_id
from fibershift.plans.calls import is_accepted
from fibershift.session import create_small_df
from fibershift.sinks.transport import Transport
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import PROJECTS, RESOURCES, Resource
from fibershift.sources.responses import (
    to_snapshot_schema,
    parse_envelopes,
    scan_json_collection,
)
from fibershift.sources.rest import scan_rest
from fibershift.storage import Folder

INITIAL_PAGE_COUNT = 8


class FetchError(RuntimeError):
    """Raised when a complete collection cannot be assembled from the target's responses."""


def _count_non_empty_pages(responses_df: DataFrame, require_distinct: bool) -> int:
    """Count non-empty pages. Raise on a failed or unparseable response, or on duplicates if ``require_distinct``."""
    has_records = array_size("records") > 0
    is_invalid = ~is_accepted() | col("envelope").isNull()
    stats_df = parse_envelopes(responses_df).agg(
        F.min(when(is_invalid, struct("path", "status", "error"))),
        count_if(has_records),
        count_distinct(when(has_records, sha2("body", 256))),
    )
    failure, non_empty_count, distinct_count = stats_df.first()
    if failure is not None:
        raise FetchError(
            f"No readable reply to {failure.path}: status {failure.status}, error {failure.error}"
        )
    if require_distinct and distinct_count < non_empty_count:
        raise FetchError(
            "Different pages hold the same records; the target does not seem to understand the paging."
        )
    return non_empty_count


def fetch_pages(
    path: str,
    transport: Transport,
    responses_folder: Folder,
    paging: str | None = None,
    page_count: int | None = None,
) -> DataFrame:
    """Fetch, store and return the response for every ``page`` of a collection.

    ``paging`` is a query string template with a zero-based ``{page}`` placeholder. Pages are fetched in parallel: all
    at once if ``page_count`` is known, otherwise in rounds that double the total until a page is empty. Without
    ``paging`` the collection is fetched in a single request, which is only suitable for small collections.
    """
    discover_pages = bool(paging) and page_count is None
    page_range = range(INITIAL_PAGE_COUNT if discover_pages else page_count or 1)
    response_dfs = []
    while page_range:
        page_numbers_df = responses_folder.spark.range(
            page_range.start, page_range.stop
        ).toDF("page")
        response_dfs.append(
            scan_rest(
                page_numbers_df,
                f"{path}?{paging}" if paging else path,
                transport,
                responses_folder,
            )
        )
        all_non_empty = _count_non_empty_pages(response_dfs[-1], discover_pages) == len(
            page_range
        )
        page_range = (
            range(page_range.stop, 2 * page_range.stop)
            if discover_pages and all_non_empty
            else None
        )
    return union_all(response_dfs)


def fetch_snapshot(
    resource: Resource,
    project_id: int | None,
    transport: Transport,
    output_folder: Folder,
    paging: str | None = None,
) -> DataFrame:
    """Fetch a full collection in its snapshot schema, with ``pos`` recording the order received."""
    pages_df = fetch_pages(
        resource.path(project_id),
        transport,
        output_folder / "fetched" / resource.name,
        paging,
    )
    pos = shiftleft("page", 32) + col("record_no")
    return to_snapshot_schema(scan_json_collection(pages_df), resource, pos, project_id)


def snapshot_target(
    spark: SparkSession, transport: Transport, data_dir: str, paging: str | None = None
) -> DataFrame:
    """Write a new version of every snapshot to ``data_dir`` and return the record count of each.

    If there is no working project, only the projects are fetched and the other snapshots are empty.
    """
    inventory = Inventory(spark, data_dir)

    def refresh_snapshot(
        resource: Resource, project_id: int | None = None
    ) -> DataFrame:
        snapshot_table = inventory.versions(resource.snapshot)
        if project_id is None and resource != PROJECTS:
            return snapshot_table.append(
                create_small_df(spark, [], snapshot_table.schema)
            )
        return snapshot_table.append(
            fetch_snapshot(resource, project_id, transport, inventory.folder, paging)
        )

    snapshots = {PROJECTS: refresh_snapshot(PROJECTS)}
    working_project_id = get_first_project_id(snapshots[PROJECTS])
    snapshots |= {
        resource: refresh_snapshot(resource, working_project_id)
        for resource in RESOURCES
        if resource.snapshot and resource != PROJECTS
    }
    record_counts = [
        (resource.snapshot, df.count()) for resource, df in snapshots.items()
    ]
    return create_small_df(spark, record_counts, "table_name string, records bigint")
