"""Reconcile the fibers expected from the source with those in the target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    flatten,
    inline_outer,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from fibershift.functions.columns import first_matching_label
from fibershift.functions.jsontext import render_json
from fibershift.loads.fibers import (
    select_onus_for_run,
    diagnose_fiber_matches,
    build_fiber_rows,
)
from fibershift.loads.loader import Loader
from fibershift.operators.grouping import dedup_by_key
from fibershift.operators.ports import explode_cto_splitters, build_port_search_text
from fibershift.operators.projects import filter_by_project
from fibershift.operators.skew import join_children, join_salted, disable_broadcast
from fibershift.plans.target import get_first_cto_per_code, get_project_ctos
from fibershift.run import Run
from fibershift.session import truncate_lineage, run_concurrently
from fibershift.sources.inventory import Inventory
from fibershift.sources.resources import FIBERS

ENDPOINT_COLUMNS = ["found_input_id", "output_port_id"]
DIAGNOSIS_COLUMNS = ("onu_pos", "id_reservation_onu", "status", "sought", "cto_id")


def _get_expected_fibers(inventory: Inventory) -> DataFrame:
    matched = build_fiber_rows(inventory, select_onus_for_run(inventory, Run())).filter(
        "input_count > 0"
    )
    projected = matched.selectExpr(
        "onu_id", "onu_pos", "output_port_id", "input_port_id AS expected_input_id"
    )
    return truncate_lineage(dedup_by_key(projected, "onu_id", "onu_pos"))


def _get_splitter_ports(inventory: Inventory) -> DataFrame:
    """Return the splitter ports deduplicated by port id, keeping the first occurrence."""
    ports = explode_cto_splitters(get_project_ctos(inventory)).select(
        "*", posexplode("ports").alias("port_no", "port")
    )
    order_by = ["pos", "splitter_no", "port_no"]
    projected = ports.selectExpr(
        "port.id AS found_input_id",
        "id AS found_cto_id",
        "port.name AS found_port_name",
        *order_by,
    )
    return dedup_by_key(projected, "found_input_id", order_by).drop(*order_by)


def _get_actual_fibers(inventory: Inventory) -> DataFrame:
    """Return one row per target fiber with its input CTO and port, flagged if an earlier fiber has the same endpoints."""
    project_fibers = filter_by_project(inventory["target_fibers"], inventory.project_id)
    fibers = dedup_by_key(project_fibers, "id", "pos").withColumnsRenamed(
        {"id": "fiber_id", "input_port_id": ENDPOINT_COLUMNS[0]}
    )
    with_first_pos = join_salted(
        fibers,
        fibers.groupBy(*ENDPOINT_COLUMNS).agg(F.min("pos").alias("first_pos")),
        ENDPOINT_COLUMNS,
    )
    with_input_port = join_salted(
        with_first_pos,
        disable_broadcast(_get_splitter_ports(inventory)),
        "found_input_id",
    )
    return truncate_lineage(
        with_input_port.withColumn("doubled", col("pos") > col("first_pos"))
    )


def reconcile_fibers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join expected and actual fibers on the ONU port and flag those that are missing, unknown, miswired or duplicated."""
    inventory = Inventory(spark, data_dir)
    expected, actual = run_concurrently(
        spark,
        lambda: _get_expected_fibers(inventory),
        lambda: _get_actual_fibers(inventory),
    )
    # Unlike a full outer join, a left join plus an anti join can split a port key that is skewed on either side.
    joined = join_children(expected, actual, "output_port_id", "fiber_id")
    unmatched = join_salted(
        actual,
        expected.select("output_port_id").distinct(),
        "output_port_id",
        "left_anti",
    )
    status_conditions = {
        "MISSING": col("fiber_id").isNull(),
        "UNKNOWN": col("onu_id").isNull(),
        "MISWIRED": ~(col("expected_input_id") == col("found_input_id")).eqNullSafe(
            True
        ),
        "DOUBLED": col("doubled"),
    }
    return joined.unionByName(unmatched, allowMissingColumns=True).select(
        "onu_id",
        "fiber_id",
        "output_port_id",
        "expected_input_id",
        "found_input_id",
        "found_cto_id",
        "found_port_name",
        first_matching_label(status_conditions, "SAME").alias("status"),
    )


def _get_candidate_names() -> Column:
    """Return the candidates for a failed lookup: all ``splitters``, or all ports of the splitters whose name matched."""

    def build_candidate(
        splitter_index: Column, port_no: Column, port_id: Column, name: Column
    ) -> Column:
        fields = {
            "splitter_no": splitter_index + 1,
            "port_no": port_no,
            "port_id": port_id,
            "found_name": name,
        }
        return struct(*(value.alias(field) for field, value in fields.items()))

    def build_port_candidates(splitter: Column, index: Column) -> Column:
        candidates = transform(
            splitter["ports"],
            lambda port, i: build_candidate(index, i + 1, port["id"], port["name"]),
        )
        return when(splitter["name"] == col("splitter_code"), candidates)

    splitters = transform(
        "splitters",
        lambda splitter, i: build_candidate(i, lit(None), lit(None), splitter["name"]),
    )
    ports = flatten(array_compact(transform("splitters", build_port_candidates)))
    return when(col("status") == "SPLITTER_NOT_FOUND", splitters).when(
        col("status") == "PORT_NOT_FOUND", ports
    )


def _get_failed_searches(inventory: Inventory, run: Run) -> DataFrame:
    terms_by_status = {
        "CTO_NOT_FOUND": col("nap_code"),
        "SPLITTER_NOT_FOUND": col("splitter_code"),
    }
    terms_by_status["PORT_NOT_FOUND"] = build_port_search_text()
    search_term = coalesce(
        *(
            when(col("status") == status, term)
            for status, term in terms_by_status.items()
        )
    )
    failed = (
        diagnose_fiber_matches(inventory, run)
        .filter(col("status").isin(*terms_by_status))
        .withColumn("sought", search_term)
    )
    with_cto = join_salted(failed, get_first_cto_per_code(inventory), "nap_code")
    return with_cto.select(
        "onu_name", *DIAGNOSIS_COLUMNS, _get_candidate_names().alias("found")
    )


def list_fiber_candidates(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """List the candidate splitters or ports in the target for each fiber that cannot be connected.

    The result and the run log show the search term next to the candidates to help spot misspelled names. Sends no requests.
    """
    inventory = Inventory(spark, data_dir)
    loader = Loader(inventory, run)
    if loader.has_project():
        failed = (loader.out / "candidates" / loader.label).store(
            lambda: _get_failed_searches(inventory, run)
        )
        log_entries = failed.select(
            col("onu_name").alias("ref"), render_json(struct("*")).alias("diagnosis")
        )
        loader.log.record(FIBERS.section, f"candidates-{loader.label}", log_entries)
    else:
        failed = _get_failed_searches(inventory, run).limit(0)
    return failed.select(*DIAGNOSIS_COLUMNS, inline_outer("found"))
