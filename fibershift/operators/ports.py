"""Look up a subscriber's splitter port in the nested arrays of the target's CTO records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    get,
    lit,
    posexplode,
    position,
    regexp_extract_all,
    row_number,
)

from fibershift.operators.skew import join_salted, disable_broadcast

# Precedes the port number in the name of every splitter output port in the target.
OUTPUT_PORT_PREFIX = "output port "
MATCH_MODES = ("whole", "substring")


def explode_cto_splitters(ctos: DataFrame) -> DataFrame:
    """Explode CTOs to one row per splitter, with ``splitter_no`` (1-based), ``splitter_code`` and ``ports``."""
    other_columns = [name for name in ctos.columns if name != "splitters"]
    exploded = ctos.select(
        *other_columns, posexplode("splitters").alias("_place", "_splitter")
    )
    return exploded.selectExpr(
        *other_columns,
        "_place + 1 AS splitter_no",
        "_splitter.name AS splitter_code",
        "_splitter.ports",
    )


def build_port_search_text() -> Column:
    """Build the substring that a port name must contain to match ``port_number``."""
    return concat(lit(OUTPUT_PORT_PREFIX), col("port_number").cast("string"))


def find_port(match: str = "whole") -> Column:
    """Return the first element of ``ports`` whose name matches ``port_number``, or null.

    ``whole`` compares the full number. ``substring`` reproduces the legacy behavior: it matches port 10 when
    searching for port 1 and misses names that start with the search text.
    """
    if match not in MATCH_MODES:
        raise ValueError(
            f"Unknown match {match!r}; choose from {', '.join(MATCH_MODES)}"
        )
    search_text = build_port_search_text()

    def is_matching_port(port: Column) -> Column:
        name = port["name"]
        if match == "substring":
            return position(search_text, name) > 1
        port_labels = regexp_extract_all(name, lit(f"{OUTPUT_PORT_PREFIX}-?[0-9]+"), 0)
        return name.contains(search_text) & array_contains(port_labels, search_text)

    return get(F.filter("ports", is_matching_port), 0)


def join_nested_port(
    paths: DataFrame, ctos: DataFrame, match: str = "whole", how: str = "inner"
) -> DataFrame:
    """Join paths to CTO splitters on ``nap_code`` and ``splitter_code``, and add the matching ``port``.

    Only the matching splitter's short port array is searched per row. If ``paths`` has ``namesake_no``, it is an
    additional join key: the 1-based index among a CTO's splitters that share the same code.
    """
    keys = ["nap_code", "splitter_code"]
    splitters = explode_cto_splitters(ctos)
    if "namesake_no" in paths.columns:
        # All rows in a window partition come from a single CTO record.
        occurrence_no = (
            row_number()
            .over(Window.partitionBy(*keys).orderBy("splitter_no"))
            .cast("long")
        )
        keys = [*keys, "namesake_no"]
        splitters = splitters.withColumn("namesake_no", occurrence_no)
    return join_salted(paths, disable_broadcast(splitters), keys, how).withColumn(
        "port", find_port(match)
    )
