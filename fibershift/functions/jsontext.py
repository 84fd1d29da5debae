"""Strict JSON parsing and null-preserving serialisation, built on Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    explode_outer,
    lit,
    map_concat,
    map_filter,
    parse_json,
    schema_of_variant,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from fibershift.functions.columns import ColumnOrName, ColumnNames, as_column, as_list


def parse_json_strict(text: ColumnOrName) -> Column:
    """Parse ``text`` into a one-element array, which is empty or null unless the input is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is wrapped in
    a JSON array with its own hash as a sentinel, which is the second element only if there is no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    validated = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "string") == sentinel
    )
    return transform(validated, lambda pair: variant_get(pair, "$[0]", "variant"))


def with_parsed_json(df: DataFrame, text: ColumnOrName, output_col: str) -> DataFrame:
    """Add ``text`` parsed as a variant, or null if it is truncated, malformed or has trailing content.

    Duplicate keys resolve to the last value. Spark only supports this through a session config, which stays enabled
    after the call. Using a generator stops Catalyst from inlining the parse into downstream filters and projections.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(output_col, explode_outer(parse_json_strict(text)))


def _get_typed_value(
    value: ColumnOrName, path: str, json_types: str, sql_type: str
) -> Column:
    actual_type = schema_of_variant(variant_get(value, path, "variant"))
    return when(
        actual_type.rlike(f"^(?:{json_types})"), try_variant_get(value, path, sql_type)
    )


def json_integer(value: ColumnOrName, path: str) -> Column:
    """Return the 64-bit integer at ``path``, or null for any other type, including numeric strings."""
    return _get_typed_value(value, path, "BIGINT", "bigint")


def json_number(value: ColumnOrName, path: str) -> Column:
    """Return the number at ``path``, or null for any other type."""
    return _get_typed_value(value, path, "BIGINT|DECIMAL|DOUBLE", "double")


def json_string(value: ColumnOrName, path: str) -> Column:
    """Return the string at ``path``, or null for any other type."""
    return _get_typed_value(value, path, "STRING", "string")


def json_text(value: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` cast to a string, or null if it is missing or null."""
    return try_variant_get(value, path, "string")


def json_elements(value: ColumnOrName, path: str = "$") -> Column:
    """Return the elements of the array at ``path``, or null for any other type."""
    return try_variant_get(value, path, "array<variant>")


def json_fields(value: ColumnOrName, path: str = "$") -> Column:
    """Return the object at ``path`` as a map, or null for any other type."""
    return try_variant_get(value, path, "map<string,variant>")


def json_set(value: ColumnOrName, keys: ColumnNames, new_value: Column) -> Column:
    """Return a copy of an object with ``new_value`` set at the path ``keys``, creating any missing parent objects."""
    key, *remaining_keys = as_list(keys)
    fields = coalesce(json_fields(value), json_fields(parse_json(lit("{}"))))
    child = (
        json_set(fields[key], remaining_keys, new_value)
        if remaining_keys
        else new_value.cast("variant")
    )
    other_fields = map_filter(fields, lambda name, _: name != key)
    return to_variant_object(map_concat(other_fields, create_map(lit(key), child)))


def render_json(value: ColumnOrName) -> Column:
    """Serialise a value to compact JSON, including null fields."""
    return to_json(as_column(value), {"ignoreNullFields": "false"})


def flatten_nested_json(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Replace nested columns with JSON strings. A null value becomes the string ``null``."""
    return df.withColumns(
        {name: coalesce(render_json(name), lit("null")) for name in as_list(columns)}
    )
