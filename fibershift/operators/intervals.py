"""Find overlapping integer ranges using a binned equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, sequence, struct

from fibershift.functions.columns import ColumnNames, as_list
from fibershift.operators.skew import join_salted


def find_overlapping_pairs(ranges: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return each same-key pair of overlapping inclusive [``low``, ``high``] ranges once, as structs ``a`` and ``b``.

    Rows need a unique ``id``. Two ranges overlap if and only if the later start lies within the other range. Each
    range is indexed under the one or two bins it covers at a bin size close to its own width, and each start probes
    its bin at every bin size in use. The cost therefore scales with the number of overlaps, not the group size.
    """
    keys = as_list(keys)
    with_bin_size = ranges.select(
        *keys, struct("*").alias("row"), expr("length(bin(bigint(high) - low)) AS bits")
    )
    first_bin, last_bin = (
        expr(f"shiftright(bigint(row.{bound}), bits)") for bound in ("low", "high")
    )
    covered_bins = explode(sequence(first_bin, last_bin))
    indexed = with_bin_size.select(
        *keys, "bits", covered_bins.alias("cell"), col("row").alias("a")
    )
    per_bin_size = join_salted(
        with_bin_size.drop("bits"),
        with_bin_size.select(*keys, "bits").distinct(),
        keys,
        "inner",
    )
    probes = per_bin_size.select(
        *keys, "bits", first_bin.alias("cell"), col("row").alias("b")
    )
    b_starts_later = "a.low < b.low OR (a.low = b.low AND a.id < b.id)"
    return (
        indexed.join(probes, [*keys, "bits", "cell"])
        .filter(b_starts_later)
        .filter("b.low <= a.high")
        .select("a", "b")
    )
