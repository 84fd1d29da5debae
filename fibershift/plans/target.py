"""Target snapshot records, filtered to the current project."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fibershift.operators.filters import filter_not_null
from fibershift.operators.grouping import dedup_by_key
from fibershift.operators.projects import filter_by_project
from fibershift.sources.inventory import Inventory


def get_project_ctos(inventory: Inventory) -> DataFrame:
    """Return the project's CTO records as received. Names and ids may be duplicated."""
    return filter_by_project(inventory["target_ctos"], inventory.project_id)


def get_project_onus(inventory: Inventory) -> DataFrame:
    """Return the project's ONU records as received. Names and ids may be duplicated."""
    return filter_by_project(inventory["target_onus"], inventory.project_id)


def get_first_cto_per_code(inventory: Inventory) -> DataFrame:
    """Deduplicate CTOs by name for lookups on ``nap_code``, keeping the first one received."""
    ctos = filter_not_null(get_project_ctos(inventory), "name").selectExpr(
        "pos",
        "name AS nap_code",
        "id AS cto_id",
        "coalesce(latitude, 0) AS cto_latitude",
        "coalesce(longitude, 0) AS cto_longitude",
        # splitters.name is null exactly when splitters is, and checking it avoids reading the nested ports.
        "splitters.name IS NOT NULL AS lists_splitters",
        "splitters",
    )
    return dedup_by_key(ctos, "nap_code", "pos").drop("pos")
