"""Convert JSON values to spreadsheet cell strings.

Spark's JSON readers either sort object keys or convert numbers to floating point, so this step runs in Python to
preserve key order and numeric precision.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# ``cells`` holds a record's fields in source order; ``nulls`` and ``nested`` list the keys with null or nested values.
RECORD_SCHEMA = "page bigint, place int, cells map<string,string>, nulls array<string>, nested array<string>"
# Spark accepts JSON nested 1,000 levels deep, and serialising each level takes up to three Python stack frames.
RECURSION_LIMIT = 4_000
LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class RawNumber(str):
    """A JSON number stored as its original source text."""


def _replace_lone_surrogates(text: str) -> str:
    return text if text.isascii() else LONE_SURROGATE.sub("\ufffd", text)


def _upper_case_escape(found: re.Match) -> str:
    return f"\\u{found[1].upper()}" if found[1] else found[0]


def to_compact_json(value: object) -> str:
    """Serialise a value to compact JSON, matching Spark's escaping."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    f"{to_compact_json(key)}:{to_compact_json(item)}"
                    for key, item in value.items()
                ]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([to_compact_json(item) for item in value]) + "]"
    if isinstance(value, RawNumber):
        return value
    return re.sub(
        r"\\u(00..)|\\.", _upper_case_escape, json.dumps(value, ensure_ascii=False)
    )


def to_plain_decimal(number: RawNumber) -> str:
    """Format a number exactly, without an exponent or trailing fractional zeros.

    Numbers whose exponent has five or more digits are returned unchanged.
    """
    if re.search("[eE][+-]?0*[1-9][0-9]{4}", number):
        return number
    integer_part, _, fraction = format(Decimal(number) or Decimal(0), "f").partition(
        "."
    )
    return f"{integer_part}.{fraction.rstrip('0')}".removesuffix(".")


def as_written(key: str, value: object) -> str:
    """Format a cell: strings and numbers unchanged, null as an empty string, and anything else as JSON."""
    if value is None:
        return ""
    return value if isinstance(value, str) else to_compact_json(value)


def explode_page_records(
    pages_df: DataFrame, format_cell: Callable[[str, object], str] = as_written
) -> DataFrame:
    """Return one ``RECORD_SCHEMA`` row per object in each page's ``body``, which must be a JSON array."""
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_row(page: int, index: int, record: dict) -> dict:
        fields = {_replace_lone_surrogates(key): value for key, value in record.items()}
        return {
            "page": page,
            "place": index,
            "cells": [
                (key, _replace_lone_surrogates(format_cell(key, value)))
                for key, value in fields.items()
            ],
            "nulls": [key for key, value in fields.items() if value is None],
            "nested": [
                key for key, value in fields.items() if isinstance(value, (list, dict))
            ],
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), RECURSION_LIMIT))
        for batch in batches:
            for page, body in zip(batch["page"].to_pylist(), batch["body"]):
                elements = enumerate(
                    json.loads(body.as_py(), parse_int=RawNumber, parse_float=RawNumber)
                )
                records = [
                    build_row(page, index, element)
                    for index, element in elements
                    if isinstance(element, dict)
                ]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return pages_df.select("page", "body").mapInArrow(parse_batches, schema)
