"""Resolve the active project: the first project listed by the target, into which all data is loaded."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from fibershift.operators.filters import filter_compare

logger = logging.getLogger(__name__)

NO_PROJECT_WARNING = "The target has no working project."


def get_working_project(projects: DataFrame) -> dict[str, object]:
    """Return the first project as a dict. Log a warning and return an empty dict if there is none or its id is 0."""
    first_project = projects.orderBy("pos").drop("pos").first()
    if first_project is None or not first_project["id"]:
        logger.warning(NO_PROJECT_WARNING)
        return {}
    return first_project.asDict()


def get_first_project_id(projects: DataFrame) -> int | None:
    """Return the id of the active project, or None if there is none."""
    return get_working_project(projects).get("id")


def filter_by_project(snapshot: DataFrame, project_id: int | None) -> DataFrame:
    """Return a project's records, or no rows if the id is None. The id is a literal to allow predicate pushdown."""
    return filter_compare(snapshot, "project_id", "=", project_id).drop("project_id")


def filter_by_first_project(snapshot: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the records that belong to the first project in ``projects``."""
    return filter_by_project(snapshot, get_first_project_id(projects))
