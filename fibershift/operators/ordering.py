"""Sort, number, rank and paginate rows without moving a whole table or large group to a single partition."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from fibershift.functions.columns import ColumnNames, as_list
from fibershift.operators.skew import join_salted
from fibershift.session import truncate_lineage

# Pages ending within this many rows use a top-k query; deeper pages require numbering the whole table.
TOP_K_ROWS = 100_000


@dataclass(frozen=True)
class Page:
    """Pagination parameters: skip ``offset`` rows and take the next ``limit``."""

    limit: int = 100
    offset: int = 0

    def __post_init__(self) -> None:
        if self.limit < 0 or self.offset < 0:
            raise ValueError(
                f"limit and offset must not be negative, but are {self.limit} and {self.offset}"
            )


def sort_by(df: DataFrame, order_by: ColumnNames) -> DataFrame:
    """Sort ascending, nulls first, into range partitions of roughly equal size."""
    return df.repartitionByRange(*as_list(order_by)).sortWithinPartitions(
        *as_list(order_by)
    )


def number_rows(
    df: DataFrame,
    order_by: ColumnNames,
    keys: ColumnNames = (),
    name: str = "row_no",
    size_as: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group; ``size_as`` names an optional column for the group size.

    Unlike a window function, this distributes a large group, or the whole table, across tasks. Rows are range
    partitioned and sorted, and each segment (a group's rows in one partition) is offset by the sizes of the preceding
    segments. Only the segment counts are windowed. Range bounds are sampled, so the sorted rows are materialized first.
    """
    keys = as_list(keys)
    segment_key = struct(*keys, spark_partition_id().alias("_range"))
    sorted_df = sort_by(df, [*keys, *as_list(order_by)])
    rows = truncate_lineage(
        sorted_df.withColumns(
            {"_piece": segment_key, "_serial": monotonically_increasing_id()}
        )
    )
    segments = rows.groupBy("_piece").agg(
        count("*").alias("rows"), F.max("_serial").alias("last")
    )
    group_window = Window.partitionBy(*(f"_piece.{key}" for key in keys))
    offsets = segments.select(
        "_piece",
        (F.sum("rows").over(group_window.orderBy("_piece._range")) - col("last")).alias(
            "_shift"
        ),
        *([F.sum("rows").over(group_window).alias(size_as)] if size_as else []),
    )
    # Without keys there is one offset per partition, which is always small enough to broadcast.
    row_number = (col("_serial") + col("_shift")).alias(name)
    return rows.join(offsets if keys else broadcast(offsets), "_piece").select(
        *df.columns, row_number, *offsets.columns[2:]
    )


def rank_by_count(
    df: DataFrame, count_col: str, name: str, keys: ColumnNames = ()
) -> DataFrame:
    """Rank rows within each group by ``count_col`` descending; ties share a rank.

    The window covers only the distinct counts, of which there are fewer than sqrt(2N) for N counted items.
    """
    keys = as_list(keys)
    rows = truncate_lineage(df)
    tie_counts = rows.groupBy(*keys, count_col).agg(count("*").alias("_ties"))
    running_total = F.sum("_ties").over(
        Window.partitionBy(*keys).orderBy(desc(count_col))
    )
    ranks = tie_counts.select(
        *keys, count_col, (running_total - col("_ties") + 1).alias(name)
    )
    return join_salted(rows, ranks, [*keys, count_col], null_safe=True)


def page_rows(
    df: DataFrame, order_by: ColumnNames, limit: int = 100, offset: int = 0
) -> DataFrame:
    """Return one page of rows with their global 1-based ``row_no``. ``order_by`` must define a total order."""
    page = Page(limit, offset)
    end = page.offset + page.limit
    if end <= TOP_K_ROWS:
        row_number = (
            F.row_number().over(Window.orderBy(*as_list(order_by))).cast("long")
        )
        numbered = (
            df.orderBy(*as_list(order_by)).limit(end).withColumn("row_no", row_number)
        )
    else:
        numbered = number_rows(df, order_by)
    return numbered.filter(col("row_no").between(page.offset + 1, end))


def page_snapshot(snapshot: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """Return one page of a target snapshot in the order received. Offsets count rows because ``pos`` has gaps."""
    return page_rows(snapshot, "pos", limit, offset)


def paginate(df: DataFrame, order_by: ColumnNames, page: Page | None) -> DataFrame:
    """Return the rows in ``page``, or all rows if it is None."""
    return (
        df
        if page is None
        else page_rows(df, order_by, page.limit, page.offset).drop("row_no")
    )
