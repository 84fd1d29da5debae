"""Source and target system tables, read from a Parquet folder with their declared schemas."""

from __future__ import annotations

import copy
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fibershift.operators.projects import get_working_project
from fibershift.session import map_concurrently
from fibershift.sources.schemas import TABLES, TARGET_TABLES, TEXT
from fibershift.storage import BatchTable, Folder

VERSIONED_TABLES = (*TARGET_TABLES, "plan_mapping")


class InputValidationError(ValueError):
    """Raised when a table's columns, types or ids do not match its declaration."""


class Inventory:
    """Table catalog: ``inventory["nap"]`` returns the ``nap`` table with exactly its declared columns.

    Tables are read from ``<data_dir>/<name>.parquet``, which may be a file or a folder. If that path does not exist,
    a narrow table is read from the stacked table that contains it, filtered by ``kind``. The latest version of a
    snapshot or of the plan mapping in ``<data_dir>/snapshots`` takes precedence over both.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, str(data_dir))
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._scan(name)
        return self._tables[name]

    @cached_property
    def project(self) -> dict[str, object]:
        """The working project's record from the snapshot, or an empty dict if there is none."""
        return get_working_project(self["target_projects"])

    @property
    def project_id(self) -> int | None:
        return self.project.get("id")

    def replacing(self, **tables: DataFrame) -> Inventory:
        """Return a copy of the inventory with the given tables replaced or added, such as refreshed snapshots."""
        updated = copy.copy(self)
        updated._tables = {**self._tables, **tables}
        if "target_projects" in tables:
            vars(updated).pop("project", None)
        return updated

    def location(self, name: str) -> Folder:
        version_folders = (
            self.versions(name).parts() if name in VERSIONED_TABLES else []
        )
        return (
            version_folders[-1] if version_folders else self.folder / f"{name}.parquet"
        )

    def versions(self, snapshot: str) -> BatchTable:
        return BatchTable(self.folder / "snapshots" / snapshot, TABLES[snapshot].ddl)

    def check_schemas(self, names: Iterable[str]) -> None:
        """Raise if a declared column is missing or has the wrong type. An unchecked read would fill it with nulls."""
        expected_schemas: dict[str, dict[str, str]] = {}
        for name in names:
            physical_table = self._holder(name)
            expected_schemas.setdefault(
                physical_table, {} if physical_table == name else {"kind": TEXT}
            ).update(TABLES[name].columns)

        def find_schema_errors(physical_table: str) -> list[str]:
            actual_types = dict(
                self.spark.read.parquet(self.location(physical_table).path).dtypes
            )
            return [
                f"{physical_table}.{column} should be {sql_type} but is {actual_types.get(column, 'missing')}"
                for column, sql_type in expected_schemas[physical_table].items()
                if actual_types.get(column) != sql_type
            ]

        if errors := [
            error
            for table_errors in map_concurrently(
                self.spark, find_schema_errors, expected_schemas
            )
            for error in table_errors
        ]:
            raise InputValidationError("; ".join(errors))

    def _holder(self, name: str) -> str:
        stacked_table = TABLES[name].stacked_in
        return (
            name
            if stacked_table is None or self.location(name).exists()
            else stacked_table
        )

    def _scan(self, name: str) -> DataFrame:
        physical_table = self._holder(name)
        ddl = TABLES[name].ddl
        if physical_table == name:
            return (
                self.spark.read.schema(ddl)
                .parquet(self.location(name).path)
                .drop("part")
            )
        stacked_df = self.spark.read.schema(f"kind string, {ddl}").parquet(
            self.location(physical_table).path
        )
        return stacked_df.filter(f"kind = '{name}'").drop("kind")
