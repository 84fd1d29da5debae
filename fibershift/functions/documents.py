"""Builders for nested columns, including the port, waypoint and telephony arrays in the target's documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from fibershift.functions.columns import ColumnOrName, as_column
from fibershift.functions.text import or_empty

# Sentinel values the source stores for an unused telephone line.
EMPTY_PHONE_VALUES = ("", "0")


def document(template: object) -> Column:
    """Build a nested column, converting dicts to structs and lists to arrays. Leaves are columns, literals or ``None``."""
    if isinstance(template, Mapping):
        return struct(*(document(value).alias(key) for key, value in template.items()))
    if isinstance(template, list):
        return (
            array(*map(document, template))
            if template
            else expr("CAST(array() AS array<string>)")
        )
    return expr("CAST(NULL AS string)") if template is None else lit(template)


def port(name: Column, direction: Column | str) -> Column:
    """Build the struct for an available optical port."""
    return document(
        {
            "connector": False,
            "fusion": False,
            "id": None,
            "name": name,
            "portConnected": None,
            "reservationCode": None,
            "status": "AVAILABLE",
            "type": direction,
            "networkComponent": None,
        }
    )


def port_count(outlet_count: ColumnOrName) -> Column:
    """Return a splitter's port count: one input plus its outlets, or 0 if the outlet count is negative."""
    return greatest(as_column(outlet_count).cast("long") + 1, lit(0))


def port_names(outlet_count: ColumnOrName) -> Column:
    """Build the array of port names: ``input 0``, then ``output 1`` through ``output <outlet_count>``."""
    port_numbers = when(
        as_column(outlet_count) >= 0, sequence(lit(0), outlet_count)
    ).otherwise(array())
    return transform(
        port_numbers,
        lambda n: concat(when(n == 0, "input ").otherwise("output "), n.cast("string")),
    )


def splitter_ports(outlet_count: ColumnOrName) -> Column:
    """Build the array of port structs for a splitter with the given number of outlets."""
    return transform(
        port_names(outlet_count),
        lambda name, i: port(name, when(i == 0, "INPUT").otherwise("OUTPUT")),
    )


def generate_ports(df: DataFrame, count_column: str) -> DataFrame:
    """Add a ``ports`` array generated from the outlet count in ``count_column``."""
    return df.withColumn("ports", splitter_ports(count_column))


def derive_telephony(df: DataFrame) -> DataFrame:
    """Select each reservation's first active telephone line and the corresponding password.

    Adds ``has_telephony``, ``tel_number``, ``tel_password`` and ``telephonies``, an array of at most one line.
    """
    has_line1, has_line2 = (
        ~or_empty(column).isin(*EMPTY_PHONE_VALUES)
        for column in ("tel_number1", "tel_number2")
    )
    with_line_df = df.withColumns(
        {
            "has_telephony": has_line1 | has_line2,
            "tel_number": when(has_line1, col("tel_number1")).when(
                has_line2, col("tel_number2")
            ),
            "tel_password": when(has_line1, col("tel_pwd1")).when(
                has_line2, col("tel_pwd2")
            ),
        }
    )
    tel_number = col("tel_number")
    telephonies = document(
        [
            {
                "password": col("tel_password"),
                "telNumber": tel_number,
                "username": tel_number,
            }
        ]
    )
    return with_line_df.withColumn(
        "telephonies", when(col("has_telephony"), telephonies).otherwise(array())
    )


def build_link_arrays(df: DataFrame) -> DataFrame:
    """Add a fibre's ``ports`` (its inputs, then the ONU's port) and ``way_points`` (the ONU, then the CTO).

    Requires ``input_port_names``, ``output_port_name`` and the ``onu_`` and ``cto_`` coordinate columns.
    """
    input_ports = transform("input_port_names", lambda name: port(name, "INPUT"))
    output_ports = array(port(col("output_port_name"), "OUTPUT"))
    endpoints = [
        {"latitude": col(f"{prefix}_latitude"), "longitude": col(f"{prefix}_longitude")}
        for prefix in ("onu", "cto")
    ]
    return df.withColumns(
        {"ports": concat(input_ports, output_ports), "way_points": document(endpoints)}
    )
