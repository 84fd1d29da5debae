import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from fibershift.functions.addresses import ipv4_to_int, prefix_length
from fibershift.functions.clock import format_path_timestamp, add_run_timestamp
from fibershift.functions.columns import fill_defaults
from fibershift.functions.documents import derive_telephony, generate_ports
from fibershift.functions.geo import parse_valid_coordinates
from fibershift.functions.jsontext import (
    json_integer,
    json_set,
    render_json,
    with_parsed_json,
)
from fibershift.functions.masking import count_secrets, mask_secrets
from fibershift.functions.numbers import coerce_numeric
from fibershift.functions.text import (
    classify_by_rules,
    clean_names,
    form_encode,
    add_label_lenient,
    add_label_strict,
    truncate_text,
)
from fibershift.loads.vlans import DEFAULT_SERVICE_TYPE, SERVICE_RULES
from fibershift.session import create_small_df


@pytest.fixture
def outputs(spark):
    """Return a helper that applies a transform and maps each input value to its result in column ``x``."""

    def apply_transform(transform, values, sql_type="string"):
        df = create_small_df(
            spark,
            [(value, value) for value in values],
            f"given {sql_type}, x {sql_type}",
        )
        return {
            row.given: row.x for row in transform(df).select("given", "x").collect()
        }

    return apply_transform


def test_coerce_numeric_parses_leading_number(outputs):
    cases = {
        "12abc": 12,
        "-34,61": -34,
        ".5": 0.5,
        " \t+1.5e2x": 150,
        "1e": 1,
        "5.": 5,
        "NaN": 0,
        "- 1": 0,
        "": 0,
        None: 0,
    }
    assert outputs(lambda df: coerce_numeric(df, "x"), cases) == cases


def test_parses_only_plain_decimal_coordinates_in_range(spark):
    valid = [("-90", "180"), ("0", "0.1")]
    invalid = [
        ("0", "-0.0"),
        ("90.1", "0"),
        ("1\n", "1"),
        (" 1", "1"),
        ("1e1", "1"),
        (".5", "1"),
        (None, "1"),
    ]
    df = create_small_df(spark, valid + invalid, "latitude string, longitude string")
    assert [tuple(row.point) for row in parse_valid_coordinates(df).collect()] == [
        (-90, 180),
        (0, 0.1),
    ]


def test_clean_names_strips_digits_and_punctuation(outputs):
    cases = {"Gestion 3": "Gestion", 'a_B@.;-"\t٣': "a_B\t٣", None: ""}
    assert outputs(lambda df: clean_names(df, "x"), cases) == cases


def test_service_type_ignores_only_ascii_case(outputs):
    cases = {"Gestion": "MANAGEMENT", "voip": "TELEPHONY", "Internet-2": "INTERNET"}
    cases |= dict.fromkeys(["Gestion 3", "Gestión", "voıp", None], "DATA")
    assert (
        outputs(
            lambda df: classify_by_rules(
                df, "x", SERVICE_RULES, DEFAULT_SERVICE_TYPE, "x"
            ),
            cases,
        )
        == cases
    )


def test_strict_and_lenient_labels_differ_only_on_null(outputs):
    assert outputs(lambda df: add_label_strict(df, "x", "{x}_5G"), ["", None]) == {
        "": "_5G",
        None: None,
    }
    assert outputs(lambda df: add_label_lenient(df, "x", "{x}_5G"), ["", None]) == {
        "": "_5G",
        None: "_5G",
    }


def test_defaults_replace_null_but_not_empty_string(outputs):
    assert outputs(lambda df: fill_defaults(df, {"x": "d"}), ["", None]) == {
        "": "",
        None: "d",
    }


def test_truncation_preserves_multibyte_characters(outputs):
    cases = {"a" * 29 + "ñx": "a" * 29 + "ñ", "🏠" * 31: "🏠" * 30}
    assert outputs(lambda df: truncate_text(df, "x", 30), cases) == cases


def test_form_encoding(outputs):
    cases = {"Ñ #4 &+/*~-_.": "%C3%91+%234+%26%2B%2F%2A%7E-_."}
    assert outputs(lambda df: df.withColumn("x", form_encode("x")), cases) == cases


def test_generate_ports_creates_one_input_and_n_outputs(outputs):
    cases = {2: ["input 0", "output 1", "output 2"], 0: ["input 0"], -1: [], -2: []}
    assert (
        outputs(
            lambda df: generate_ports(df, "x").withColumn("x", col("ports.name")),
            cases,
            "int",
        )
        == cases
    )


def test_telephony_uses_first_active_line_and_its_password(spark):
    phone_numbers = [("", "556"), ("0", None), ("555", "556"), ("00", None)]
    df = create_small_df(spark, phone_numbers, "tel_number1 string, tel_number2 string")
    actual = derive_telephony(
        df.selectExpr("*", "'one' AS tel_pwd1", "'two' AS tel_pwd2")
    ).collect()
    assert [
        [(line.telNumber, line.password) for line in row.telephonies] for row in actual
    ] == [
        [("556", "two")],
        [],
        [("555", "one")],
        [("00", "one")],
    ]


def test_converts_netmask_to_prefix_length(outputs):
    cases = {
        "255.255.255.0": 24,
        "0.0.0.0": 0,
        "255.255.255.255": 32,
        "255.128.000.0": 9,
    }
    cases |= dict.fromkeys(
        ["255.0.255.0", "255.255.256.0", "255.255.0", "255.255.255.0\n", "x", None]
    )
    assert (
        outputs(lambda df: df.withColumn("x", prefix_length(ipv4_to_int("x"))), cases)
        == cases
    )


def test_run_timestamps_are_utc(spark):
    run_time = datetime(2024, 3, 18, 1, 2, 3, 456789, timezone(timedelta(hours=3)))
    assert format_path_timestamp(run_time) == "2024-03-17-22-02-03"
    assert (
        add_run_timestamp(spark.range(1), run_time).first().created_date
        == "2024-03-17T22:02:03.456Z"
    )


def test_json_integer_requires_valid_json_and_integer_value(outputs):
    # The malformed JSON strings are synthetic test data.
    malformed = [
        '{"id":1} x',
        '{"id":1}]',
        '{"id":1}}',
        '{"id":1},2',
        '{"id":1},2]',
        '{"id":1',
        "{'id':1}",
        "",
        None,
    ]
    schema_mismatches = [
        '{"id":"1"}',
        '{"id":1.5}',
        '{"id":true}',
        '{"ID":1}',
        '[{"id":1}]',
        '{"id":99999999999999999999}',
    ]
    cases = {' {"id": -9007199254740993}\n': -9007199254740993} | dict.fromkeys(
        malformed + schema_mismatches
    )
    assert (
        outputs(
            lambda df: with_parsed_json(df, "x", "v").withColumn(
                "x", json_integer("v", "$.id")
            ),
            cases,
        )
        == cases
    )


def test_json_set_updates_nested_key_and_preserves_other_fields(outputs):
    cases = {
        '{"a":{"b":null,"c":null},"z":[1.5,{"y":null}]}': {
            "a": {"b": "new", "c": None},
            "z": [1.5, {"y": None}],
        },
        '{"a":null,"A":1}': {"a": {"b": "new"}, "A": 1},
        "{}": {"a": {"b": "new"}},
    }
    updated_json = render_json(json_set("v", ["a", "b"], lit("new")))
    actual = outputs(
        lambda df: with_parsed_json(df, "x", "v").withColumn("x", updated_json), cases
    )
    assert {
        input_json: json.loads(output_json)
        for input_json, output_json in actual.items()
    } == cases


def test_secrets_are_masked_at_any_depth(spark):
    # The secrets are fake test values.
    cases = {
        r'{"Password": "a\"b\\", "user": "password"}': (
            {"Password": "***", "user": "password"},
            1,
        ),
        '{"l":[{"my_COMMUNITY" : -1.5e3},{"password":false}]}': (
            {"l": [{"my_COMMUNITY": "***"}, {"password": "***"}]},
            2,
        ),
        '{"password":null,"passwords":""}': ({"password": None, "passwords": "***"}, 1),
        '{"password":{"password":["]"]},"n":1}': ({"password": "***", "n": 1}, 1),
        r'{"pass\u0077ord":"x"}': ({"password": "***"}, 1),
        r'{"\u000community":"x"}': ({"\fommunity": "x"}, 0),
        r'{"note":"\"password\":\"x\"","tags":["password","y"]}': (
            {"note": '"password":"x"', "tags": ["password", "y"]},
            0,
        ),
        json.dumps({"password": "\\" * 200_000}): ({"password": "***"}, 1),
        "{}": ({}, 0),
    }
    df = create_small_df(spark, [(text,) for text in cases], "text string")
    masked = df.select(mask_secrets("text"), count_secrets("text")).collect()
    assert [(json.loads(text), secret_count) for text, secret_count in masked] == list(
        cases.values()
    )
