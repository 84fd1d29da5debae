"""Tests for the physical plans Spark produces when tables are too large to broadcast."""

import re

import pytest

from fibershift.loads.importer import LOADS_BY_MODE
from fibershift.plans.plant import deduplicate_naps
from fibershift.plans.target import get_project_onus
from fibershift.reconciliation.ledger import list_surplus_records
from fibershift.reports.layouts import CLIENTS, FIBER_PATHS, SUBSCRIBERS, TARGET_ONUS
from fibershift.run import Run
from fibershift.session import overridden
from fibershift.sources.inventory import Inventory
from tests.support import make_api_call, rows

LOADS = [load for loads in LOADS_BY_MODE.values() for load in loads]
NON_SCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|Broadcast|EvalPython|MapInArrow|MapInPandas"
)


@pytest.fixture
def inventory(spark, sample_dir):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Inventory(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("load", LOADS, ids=lambda load: load.resource.name)
def test_payloads_are_built_with_equi_joins_and_no_python_udfs(
    inventory, plan_of, load
):
    assert (
        NON_SCALABLE_OPERATOR_PATTERN.findall(plan_of(load.outbox(inventory, Run())))
        == []
    )


@pytest.mark.parametrize(
    "report",
    [CLIENTS, FIBER_PATHS, SUBSCRIBERS, TARGET_ONUS],
    ids=lambda report: report.name,
)
def test_reports_avoid_single_partition_shuffles(inventory, plan_of, report):
    plan = plan_of(report.rows(inventory))
    assert (
        NON_SCALABLE_OPERATOR_PATTERN.findall(plan) == []
        and "SinglePartition" not in plan
    )


def test_filters_and_column_pruning_are_pushed_down_to_scan(inventory, plan_of):
    plan = plan_of(get_project_onus(inventory).select("name"))
    assert (
        "EqualTo(kind,target_onus)" in plan
        and f"EqualTo(project_id,{inventory.project_id})" in plan
    )
    assert "ReadSchema: struct<kind:string,project_id:bigint,name:string>" in plan


def test_fiber_report_scans_each_table_once_and_prunes_unused_columns(
    inventory, plan_of
):
    scans = re.findall("ReadSchema: .*", plan_of(FIBER_PATHS.rows(inventory)))
    assert len(scans) == 8
    assert not re.search("comentario|latitude|password|email", "".join(scans))


def test_deduplication_applies_window_group_limit_before_shuffle(inventory, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(deduplicate_naps(inventory))
    )


def test_subscriber_report_shuffle_count_is_bounded(inventory, plan_of):
    lookup_tables = {
        name: inventory[name].hint("broadcast")
        for name in ("olt", "onu_profile", "onu_type")
    }
    plan = plan_of(SUBSCRIBERS.rows(inventory.replacing(**lookup_tables)))
    assert len(re.findall(r"hashpartitioning\(id_reservation_onu", plan)) == 3
    assert len(re.findall(r"hashpartitioning\((?!id_onu_profile)", plan)) <= 21


def test_kept_ids_are_not_broadcast_despite_small_size_estimate(spark, data, plan_of):
    posts = [
        make_api_call(n, n, ref="M", request="{}", body=f'{{"id":{n}}}')
        for n in (1, 2, 3)
    ]
    surplus_df = list_surplus_records(spark, data(api_log=posts))
    assert NON_SCALABLE_OPERATOR_PATTERN.findall(plan_of(surplus_df)) == []
    assert rows(surplus_df.select("surplus_id", "kept_id")) == [(1, 3), (2, 3)]
