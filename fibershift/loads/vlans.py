"""Load VLANs into the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fibershift.functions.text import ClassificationRule, classify_by_rules, clean_names
from fibershift.loads.loader import LoadSpec, build_outbox, run_load
from fibershift.operators.skew import join_salted
from fibershift.run import Run
from fibershift.sinks.delivery import build_payloads
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import VLANS

COLUMNS = ("id_lan2lan", "name", "vid", "cos", "service_type", "remarks")

# Rules for deriving the service type from the source VLAN name.
MANAGEMENT = "MANAGEMENT"
SERVICE_RULES = (
    ClassificationRule("GESTION", MANAGEMENT),
    ClassificationRule("VOIP", "TELEPHONY"),
    ClassificationRule("INTERNET", "INTERNET", anywhere=True),
)
DEFAULT_SERVICE_TYPE = "DATA"


def vlan_outbox(inventory: Inventory, run: Run) -> DataFrame:
    """Build one payload per VLAN. The target expects the tag and class of service as strings."""
    vlans = inventory["vlan"].selectExpr(
        "id AS id_lan2lan", "nombre AS name", "vlan AS vid", "'' AS remarks"
    )
    # The provider populates the class of service with the ID of an OLT that carries the VLAN.
    cos_by_vlan = (
        inventory["olt_vlan"].groupBy("id_lan2lan").agg(F.min("id_olt").alias("cos"))
    )
    classified = classify_by_rules(
        vlans, "name", SERVICE_RULES, DEFAULT_SERVICE_TYPE, "service_type"
    )
    rows = join_salted(clean_names(classified, "name"), cos_by_vlan, "id_lan2lan")
    template = {
        "name": col("name"),
        "vid": col("vid").cast("string"),
        "cos": col("cos").cast("string"),
        "serviceType": col("service_type"),
        "remarks": col("remarks"),
    }
    return build_outbox(build_payloads(rows, template, "id_lan2lan", "vid"), COLUMNS)


VLAN_LOAD = LoadSpec(VLANS, vlan_outbox)


def with_new_vlans(inventory: Inventory, created: DataFrame) -> Inventory:
    """Return the inventory with ``created`` appended to the target VLANs, keeping the lowest ``id`` per ``vid``."""
    last_pos = lit(2**63 - 1).alias("pos")
    new_vlans = created.groupBy("vid").agg(F.min("id").alias("id"), last_pos)
    return inventory.replacing(
        target_vlans=inventory["target_vlans"].unionByName(
            new_vlans, allowMissingColumns=True
        )
    )


def migrate_vlans(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Load every VLAN with a cleaned name and a service type derived from its original name."""
    return run_load(spark, data_dir, run, VLAN_LOAD).select(*COLUMNS)
