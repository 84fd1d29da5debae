"""Land each source table as Parquet, with a manifest for verifying completeness."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from fibershift.operators.grouping import union_all
from fibershift.session import map_concurrently, create_small_df
from fibershift.sources.database import Database, read_source_table
from fibershift.sources.inventory import InputValidationError, Inventory
from fibershift.sources.schemas import SOURCE_TABLES
from fibershift.storage import Folder, resolve_output_folder, publish_version

MAX_ERROR_EXAMPLES = 10


def validate_ids(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``InputValidationError`` if any table has a null or duplicate id."""
    ids_df = union_all(
        df.selectExpr(f"'{name}' AS table_name", f"{SOURCE_TABLES[name].key} AS id")
        for name, df in tables.items()
    )
    violations = (
        ids_df.groupBy("table_name", "id")
        .count()
        .filter("id IS NULL OR count > 1")
        .take(MAX_ERROR_EXAMPLES)
    )
    if violations:
        raise InputValidationError(
            "; ".join(
                f"{table} has {count} row(s) with id {key}"
                for table, key, count in violations
            )
        )


def manifest(inventory: Inventory) -> DataFrame:
    """Return each table's row count, id range, and number of rows with a null in any column."""
    table_dfs = [
        inventory[name].selectExpr(
            f"'{name}' AS table_name",
            f"{schema.key} AS id",
            f"({' OR '.join(f'{column} IS NULL' for column in schema.columns)}) AS incomplete",
        )
        for name, schema in SOURCE_TABLES.items()
    ]
    quoted_names = ", ".join(f"'{name}'" for name in SOURCE_TABLES)
    # Add a placeholder row with a null id per table so that empty tables also appear in the manifest.
    placeholder_df = inventory.spark.sql(
        f"SELECT explode(array({quoted_names})) AS table_name, NULL AS id, false AS incomplete"
    )
    return inventory.spark.sql(
        """
        SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
               count_if(incomplete) AS incomplete_rows
        FROM {rows} GROUP BY table_name
        """,
        rows=union_all([*table_dfs, placeholder_df]),
    )


def land_tables(
    read_table: Callable[[str], DataFrame], output_folder: Folder
) -> DataFrame:
    """Write each source table not yet committed in ``output_folder``, then publish a manifest of all tables.

    Afterwards ``output_folder`` can be used as the ``data_dir`` of the jobs.
    """
    spark = output_folder.spark
    inventory = Inventory(output_folder.spark, output_folder.path)
    pending_names = [
        name for name in SOURCE_TABLES if not inventory.location(name).committed()
    ]
    if pending_names:
        tables = dict(
            zip(pending_names, map_concurrently(spark, read_table, pending_names))
        )
        validate_ids(tables)
        map_concurrently(
            spark,
            lambda name: inventory.location(name).write_once(
                tables[name].write.format("parquet")
            ),
            pending_names,
        )
    return publish_version(manifest(inventory), output_folder / "manifest")


def land_source_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the twenty source tables from a Parquet export after validating their schemas and ids."""
    inventory = Inventory(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    if output_folder.full_path() == inventory.folder.full_path():
        raise ValueError(
            "Tables cannot be landed in the folder from which they are read."
        )
    inventory.check_schemas(SOURCE_TABLES)
    return land_tables(lambda name: inventory[name], output_folder)


def land_database(spark: SparkSession, database: Database, out_dir: str) -> DataFrame:
    """Land the twenty source tables directly from the database."""
    return land_tables(
        lambda name: read_source_table(spark, database, name), Folder(spark, out_dir)
    )


def land_plan_mapping(spark: SparkSession, csv_path: str | None, out_dir: str) -> None:
    """Land a new version of the manually maintained plan-to-package mapping, preserving CSV row order.

    If ``csv_path`` is None, keep the existing mapping, or create an empty one if none exists.
    """
    inventory = Inventory(spark, out_dir)
    schema = "plan string, olt_ip string, package_n string, package_tel string"
    if csv_path is not None:
        mapping_df = spark.read.csv(
            csv_path,
            schema,
            header=True,
            enforceSchema=False,
            escape='"',
            mode="FAILFAST",
        )
    elif inventory.location("plan_mapping").exists():
        return
    else:
        mapping_df = create_small_df(spark, [], schema)
    inventory.versions("plan_mapping").append(
        mapping_df.selectExpr("monotonically_increasing_id() AS pos", "*")
    )
