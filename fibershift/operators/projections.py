"""Choosing columns and shaping them into documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, when

from fibershift.functions.columns import ColumnOrName, as_column
from fibershift.functions.documents import document


def project_rename(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select the mapping's columns or expressions, in its order and under its keys; ``t.*`` keeps its names."""

    def named(name: str, source: ColumnOrName) -> ColumnOrName:
        return (
            source
            if isinstance(source, str) and source.endswith("*")
            else as_column(source).alias(name)
        )

    return df.select(*(named(name, source) for name, source in mapping.items()))


def pick_nested(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add the values at dotted paths, in which a number is a place in a list. Anything missing gives null."""

    def follow(path: str) -> Column:
        root, *steps = path.split(".")
        value = col(root)
        for step in steps:
            value = get(value, int(step)) if step.isdigit() else value[step]
        return value

    return df.withColumns({name: follow(path) for name, path in paths.items()})


def project_document(
    df: DataFrame, template: Mapping[str, object], name: str = "document"
) -> DataFrame:
    """Add a nested document built from columns, constants, nulls and lists."""
    return df.withColumn(name, document(template))


def project_optional_block(
    df: DataFrame, name: str, condition: Column, block: Mapping[str, object]
) -> DataFrame:
    """Add a sub-document on the rows where ``condition`` holds; the others get null."""
    return df.withColumn(name, when(condition, document(block)))
