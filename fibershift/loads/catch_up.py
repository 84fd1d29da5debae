"""Backfill the records missing from a target that was partially populated manually or by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from fibershift.loads.ctos import CTO_LOAD
from fibershift.loads.loader import LoadSpec, Loader
from fibershift.loads.olts import OLT_LOAD
from fibershift.operators.skew import join_salted
from fibershift.plans.target import get_project_ctos
from fibershift.run import Run
from fibershift.sinks.delivery import outcome
from fibershift.sources.inventory import Inventory


def _load_and_report(
    inventory: Inventory, run: Run, load: LoadSpec, *columns: str
) -> DataFrame:
    loader = Loader(inventory, run, "_missing")
    (outbox,) = loader.execute(load)
    outbox_with_status = join_salted(
        outbox,
        loader.replies(load.resource).final().select("doc_key", "status"),
        "doc_key",
    )
    return outbox_with_status.select(
        *columns, "status", coalesce("hold_reason", outcome()).alias("outcome")
    )


def migrate_missing_ctos(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Post CTOs for the NAP codes missing from the working project, and return each one's status and outcome."""
    inventory = Inventory(spark, data_dir)
    existing_codes = get_project_ctos(inventory).selectExpr("name AS codigo").distinct()
    missing_naps = join_salted(
        inventory["nap"], existing_codes, "codigo", "left_anti", null_safe=True
    )
    return _load_and_report(
        inventory.replacing(nap=missing_naps), run, CTO_LOAD, "id_nap", "name"
    )


def migrate_missing_olts(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Post the OLTs used by subscribers but missing from the target, and return each one's status and outcome."""
    inventory = Inventory(spark, data_dir)
    used_ids = inventory["reservation_onu"].selectExpr("id_olt AS id").distinct()
    used_olts = inventory["olt"].join(used_ids, "id", "left_semi")
    missing_olts = used_olts.join(
        inventory["target_olts"].selectExpr("ip_address AS ip"), "ip", "left_anti"
    )
    return _load_and_report(
        inventory.replacing(olt=missing_olts), run, OLT_LOAD, "id_olt", "ip_address"
    )
