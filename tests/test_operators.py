import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, spark_partition_id

from fibershift.audits.settings import lookup_single_account
from fibershift.operators.filters import (
    filter_compare,
    filter_in_list,
    split_by_condition,
)
from fibershift.operators.grouping import concat_children, nest_children
from fibershift.operators.lookups import with_scalar_from_first_row, lookup_scalar
from fibershift.operators.ordering import (
    TOP_K_ROWS,
    number_rows,
    page_rows,
    rank_by_count,
    sort_by,
)
from fibershift.operators.ports import find_port
from fibershift.operators.projections import extract_nested_fields, project_rename
from fibershift.operators.projects import get_first_project_id
from fibershift.operators.skew import join_children, join_salted
from fibershift.session import overridden, create_small_df
from tests.support import rows

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def shuffled(spark):
    """Disable broadcast joins and partition coalescing so queries are planned as for large tables."""
    with overridden(spark, FORCE_SHUFFLE_CONF):
        yield


def make_keyed_df(spark, id_col, num_rows, seed):
    rng = random.Random(seed)
    values = [
        (n, rng.choice([None, 0, 0, 0, *range(seed, seed + 6)]))
        for n in range(num_rows)
    ]
    return create_small_df(spark, values, f"{id_col} bigint, key int")


def get_max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_salted_matches_plain_join(spark, shuffled, how):
    left_df = make_keyed_df(spark, "a", 60, 1)
    right_df = make_keyed_df(spark, "b", 20, 4).selectExpr("b", "bigint(key) AS key")
    expected_df = left_df.join(right_df, "key", how)
    assert rows(
        join_salted(left_df, right_df, "key", how).select(*expected_df.columns)
    ) == rows(expected_df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_children_matches_plain_join(spark, shuffled, how):
    parents_df = make_keyed_df(spark, "a", 20, 1)
    children_df = make_keyed_df(spark, "b", 200, 4)
    expected_df = parents_df.join(children_df, "key", how)
    assert rows(
        join_children(parents_df, children_df, "key", "b", how).select(
            *expected_df.columns
        )
    ) == rows(expected_df)


def test_null_keys_and_skewed_child_rows_are_spread_across_partitions(spark, shuffled):
    large_df = spark.range(20_000)
    single_row_df = spark.range(1).toDF("key")
    assert (
        get_max_partition_fraction(
            join_salted(
                large_df.selectExpr("id", "if(id = 0, id, NULL) AS key"),
                single_row_df,
                "key",
            )
        )
        < 0.3
    )
    assert (
        get_max_partition_fraction(
            join_children(
                single_row_df,
                large_df.selectExpr("id", "id DIV 50000 AS key"),
                "key",
                "id",
            )
        )
        < 0.3
    )


def test_hot_key_is_split_when_joining_to_aggregate(spark, shuffled):
    facts_df = spark.range(200_000, numPartitions=16).selectExpr(
        "id", "if(id % 4 = 0, id % 1000, 17) AS key"
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with overridden(spark, low_skew_threshold_conf):
        assert (
            get_max_partition_fraction(
                join_salted(facts_df, facts_df.groupBy("key").count(), "key").filter(
                    "count + id > 0"
                )
            )
            < 0.3
        )


def test_filter_in_list_does_not_trim_items_and_empty_list_selects_all(spark):
    df = create_small_df(spark, [("a",), (" b",), ("b",), (None,)], "mac string")
    assert rows(filter_in_list(df, "mac", "a, b,a,x' OR '1'='1")) == [(" b",), ("a",)]
    assert rows(filter_in_list(df, "mac", df.union(df).filter("mac = 'b'"))) == [("b",)]
    for empty_filter in ("", None, df.limit(0)):
        assert filter_in_list(df, "mac", empty_filter).count() == 4


def test_filter_compare_rejects_unknown_operator(spark):
    with pytest.raises(ValueError, match="Unknown comparison"):
        filter_compare(spark.range(1), "id", "LIKE", 1)


def test_split_by_condition_treats_null_as_false(spark):
    valid_df, rejected_df = split_by_condition(
        create_small_df(spark, [(1,), (0,), (None,)], "n int"), col("n") > 0
    )
    assert (rows(valid_df), rows(rejected_df)) == ([(1,)], [(None,), (0,)])


def test_projections_rename_flatten_and_extract_nested_fields(spark):
    df = spark.sql(
        "SELECT 1 AS a, named_struct('b', 2, 'c', array(named_struct('d', 3))) AS s"
    )
    assert project_rename(df, {"one": "a", "rest": "s.*", "k": lit(0)}).columns == [
        "one",
        "b",
        "c",
        "k",
    ]
    assert rows(
        extract_nested_fields(df, {"x": "s.c.0.d", "y": "s.c.1.d"}).select("x", "y")
    ) == [(3, None)]


def test_lookup_scalar_fails_only_when_duplicate_key_is_matched(spark):
    cities_df = create_small_df(
        spark, [(1, "A"), (2, "B"), (2, "B")], "id bigint, city string"
    )
    assert rows(lookup_scalar(spark.range(2), cities_df, "id", "city")) == [
        (0, None),
        (1, "A"),
    ]
    with pytest.raises(SparkRuntimeException, match="Several rows offer city"):
        lookup_scalar(spark.range(3), cities_df, "id", "city").collect()


def test_strict_account_lookup_fails_eagerly_on_multiple_matches(spark, data):
    reservations = [{"id_reservation_onu": 1, "id_usuarios": 1}]
    data_dir = data(
        reservation_onu=reservations,
        reservation_pppoe=[{"id": n, "id_usuario": 1} for n in (1, 2)],
    )
    assert rows(lookup_single_account(spark, data_dir)) == [
        (1, 2, True, "SEVERAL", None)
    ]
    with pytest.raises(SparkRuntimeException, match="Several rows"):
        lookup_single_account(spark, data_dir, strict=True)


def test_scalar_from_empty_table_is_null(spark):
    assert rows(
        with_scalar_from_first_row(
            spark.range(1), create_small_df(spark, [], "pos int, v int"), "v"
        )
    ) == [(0, None)]


def test_children_are_nested_and_concatenated_in_order(spark):
    children_df = create_small_df(
        spark,
        [(1, 10, "a"), (1, 9, "b"), (1, 11, "a")],
        "id bigint, n int, text string",
    )
    assert rows(
        nest_children(spark.range(2), children_df, "id", "n", "texts", "text")
    ) == [(0, []), (1, ["b", "a", "a"])]
    assert rows(concat_children(children_df, "id", "text", "n", "|")) == [(1, "b|a|a|")]


@pytest.mark.parametrize(
    ("projects", "expected"),
    [([(5, 3), (2, 9)], 9), ([(1, 0), (2, 9)], None), ([], None)],
)
def test_first_project_id_is_returned_unless_zero_or_missing(
    spark, caplog, projects, expected
):
    assert (
        get_first_project_id(create_small_df(spark, projects, "pos bigint, id bigint"))
        == expected
    )
    assert ("no working project" in caplog.text) == (expected is None)


@pytest.mark.parametrize(
    ("names", "whole", "substring"),
    [
        (["S output port 10", "S output port 1"], 1, 0),
        (["output port 1"], 0, None),
        ([None, "S output port 01"], None, None),
    ],
)
def test_find_port_matches_by_exact_number_or_substring(spark, names, whole, substring):
    ports = [{"id": index, "name": name} for index, name in enumerate(names)]
    df = create_small_df(
        spark,
        [(1, ports)],
        "port_number bigint, ports array<struct<id:bigint,name:string>>",
    )
    assert tuple(
        df.select(find_port()["id"], find_port("substring")["id"]).first()
    ) == (whole, substring)


def test_sort_by_orders_rows_across_partitions(spark, shuffled):
    assert [row.id for row in sort_by(spark.range(500, 0, -1), "id").collect()] == list(
        range(1, 501)
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, shuffled):
    df = make_keyed_df(spark, "n", 500, 1)
    group_sizes = Counter(key for _, key in rows(df))
    running_counts = Counter()
    for _, key, row_no, size in rows(number_rows(df, "n", "key", size_as="size")):
        running_counts[key] += 1
        assert (row_no, size) == (running_counts[key], group_sizes[key])
    assert running_counts == group_sizes
    assert [row_no for _, _, row_no in rows(number_rows(df, "n"))] == list(
        range(1, 501)
    )


def test_ties_share_a_rank(spark):
    df = create_small_df(
        spark, [(None, 5), (None, 5), (None, 1), ("b", 1)], "key string, n bigint"
    )
    assert rows(rank_by_count(df, "n", "rank", "key")) == [
        (None, 1, 3),
        (None, 5, 1),
        (None, 5, 1),
        ("b", 1, 1),
    ]


def test_pages_are_contiguous_across_top_k_threshold(spark):
    df = spark.range(TOP_K_ROWS + 3, 0, -1)
    pages = [
        rows(page_rows(df, "id", 2, TOP_K_ROWS + shift)) for shift in (-2, 0, 2, 4)
    ]
    assert [len(page) for page in pages] == [2, 2, 1, 0]
    assert sum(pages, []) == [(n, n) for n in range(TOP_K_ROWS - 1, TOP_K_ROWS + 4)]


@pytest.mark.parametrize("page", [(-1, 0), (1, -1)])
def test_page_rows_rejects_negative_limit_or_offset(spark, page):
    with pytest.raises(ValueError, match="negative"):
        page_rows(spark.range(1), "id", *page)
