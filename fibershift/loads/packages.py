"""Load the service packages used to activate subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from fibershift.loads.loader import LoadSpec, build_outbox, run_load
from fibershift.loads.vlans import MANAGEMENT
from fibershift.operators.filters import filter_compare
from fibershift.operators.lookups import with_scalar_from_first_row
from fibershift.run import Run
from fibershift.sinks.delivery import build_payloads
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import PACKAGES

COLUMNS = (
    "internet_service_id",
    "name",
    "management_vlan_id",
    "category",
    "services_type",
    "enabled",
)


def with_management_vlan(inventory: Inventory, df: DataFrame) -> DataFrame:
    """Add ``management_vlan_id``: the id of the target's first management VLAN, or null if there is none."""
    vlans = filter_compare(inventory["target_vlans"], "service_type", "=", MANAGEMENT)
    return with_scalar_from_first_row(
        df, vlans.selectExpr("pos", "id AS management_vlan_id"), "management_vlan_id"
    )


def package_outbox(inventory: Inventory, run: Run) -> DataFrame:
    """Build one document per service, including bridge services. The target expects ``enabled`` as a string."""
    packages = inventory["target_services"].selectExpr(
        "id AS internet_service_id",
        "name",
        "'RESIDENTIAL' AS category",
        "'ROUTER,WIFI' AS services_type",
        "true AS enabled",
    )
    template = {
        "name": col("name"),
        "internetServiceId": col("internet_service_id"),
        "managementVlanId": col("management_vlan_id"),
        "category": col("category"),
        "servicesType": split("services_type", ","),
        "enabled": col("enabled").cast("string"),
    }
    payloads = build_payloads(
        with_management_vlan(inventory, packages),
        template,
        "internet_service_id",
        "name",
    )
    return build_outbox(
        payloads, COLUMNS, {"NO_MANAGEMENT_VLAN": col("management_vlan_id").isNull()}
    )


PACKAGE_LOAD = LoadSpec(PACKAGES, package_outbox)


def migrate_packages(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Load a residential package for each target service. All packages are held if there is no management VLAN."""
    return run_load(spark, data_dir, run, PACKAGE_LOAD).select(*COLUMNS, "ready")
