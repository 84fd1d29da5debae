"""Skew-resistant equi-joins for data with hot keys or many null keys.

Neither join forces a broadcast: Spark broadcasts a side it estimates to be small, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, struct, xxhash64

from fibershift.functions.columns import ColumnNames, as_list
from fibershift.session import get_parallelism

SALTS_PER_TASK = 4
MIN_SALTS = 64


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Prevent a broadcast in the next join. Use after an explode, where Catalyst assumes the pre-explode size."""
    return df.hint("merge")


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join on same-named columns when the left side may be skewed. The left columns come first in the result.

    A salt column, ``_lane``, is added to the join key for two reasons. First, rows with a null key, which never
    match, are salted by their first column and so are distributed across all tasks. Second, it forces a shuffle
    directly before the join even if a side was just grouped or joined on the same key, which is the only plan shape
    in which adaptive query execution (AQE) can split a hot key. With ``null_safe``, null keys match each other.
    """
    keys = as_list(on)
    if null_safe:
        key_struct = struct(*keys)
        joined = left.withColumn("_lane", key_struct).join(
            right.withColumn("_lane", key_struct).drop(*keys), "_lane", how
        )
    else:
        has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
        # A literal 0 would be constant-folded out of the join key.
        zero_salt = f"hash(`{keys[0]}`) & 0"
        salted_left = left.selectExpr(
            "*", f"if({has_null_key}, hash(`{left.columns[0]}`), {zero_salt}) AS _lane"
        )
        joined = salted_left.join(
            right.selectExpr("*", f"{zero_salt} AS _lane"), [*keys, "_lane"], how
        )
    right_columns = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in right.columns if name not in keys]
    )
    return joined.selectExpr(*(f"`{name}`" for name in [*left.columns, *right_columns]))


def join_children(
    parents: DataFrame,
    children: DataFrame,
    on: ColumnNames,
    child_id: ColumnNames,
    how: str = "left",
) -> DataFrame:
    """Join parents to their children (one-to-many) when a single parent may have a large share of the children.

    AQE cannot split the right side of a left join, so the children are salted by their id and each parent is
    replicated only for the salts that its children use.
    """
    keys = as_list(on)
    num_salts = max(MIN_SALTS, SALTS_PER_TASK * get_parallelism(parents.sparkSession))
    salted_children = children.withColumn(
        "_salt", pmod(xxhash64(*as_list(child_id)), num_salts)
    )
    replicated_parents = join_salted(
        parents, salted_children.select(*keys, "_salt").distinct(), keys, how
    )
    return join_salted(replicated_parents, salted_children, [*keys, "_salt"], how).drop(
        "_salt"
    )
