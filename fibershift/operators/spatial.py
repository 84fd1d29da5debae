"""Exact distance joins, implemented as equi-joins on a 3D Cartesian grid.

A chord is never longer than its arc, so points within a given distance differ by at most that distance on each
axis. Callers must pass distinct points, so that many rows at one placeholder location do not cause a join explosion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sequence,
    struct,
)

from fibershift.functions.geo import COORDINATE_COLUMNS, distance_m, to_cartesian
from fibershift.operators.graph import connected_components, with_component
from fibershift.operators.grouping import union_all
from fibershift.operators.skew import join_salted, disable_broadcast
from fibershift.session import truncate_lineage

AXES = ("x", "y", "z")
# Allows for floating-point error in coordinates on the order of millions of metres.
DISTANCE_TOLERANCE_M = 1e-3
# If any cell has more than CROWDED_CUBE points, the initial search radius shrinks until none has more than QUIET_CUBE.
CROWDED_CUBE, QUIET_CUBE = 256, 16
# Maximum number of distance computations allowed for a brute-force comparison of two cells.
MAX_DIRECT_PAIRS = 1024


def _cube(xyz: Column, cell_size: float, offset: float = 0.0) -> Column:
    return struct(*(floor(xyz[axis] / cell_size + offset).alias(axis) for axis in AXES))


def _join_on_grid(
    left: DataFrame,
    left_xyz: Column,
    right: DataFrame,
    right_xyz: Column,
    radius_m: float,
) -> DataFrame:
    """Return every pair within ``radius_m`` on all axes exactly once, along with some false positives.

    Cells are twice as wide as the radius, so the neighbourhood of a right row overlaps only two cells per axis.
    """
    cell_size = 2 * (radius_m + DISTANCE_TOLERANCE_M)
    with_corner = right.withColumn("_corner", _cube(right_xyz, cell_size, -0.5))
    replicated = with_corner.withColumn(
        "_step", explode(sequence(lit(0), lit(2 ** len(AXES) - 1)))
    )
    neighbour_cell = struct(
        *(
            expr(f"_corner.{axis} + getbit(_step, {bit}) AS {axis}")
            for bit, axis in enumerate(AXES)
        )
    )
    indexed_right = replicated.withColumn("_cube", neighbour_cell).drop(
        "_corner", "_step"
    )
    return (
        left.withColumn("_cube", _cube(left_xyz, cell_size))
        .join(indexed_right, "_cube")
        .drop("_cube")
    )


def join_within_radius(
    left: DataFrame,
    left_point_col: str,
    right: DataFrame,
    right_point_col: str,
    radius_m: float,
) -> DataFrame:
    """Return all pairs of rows whose points are at most ``radius_m`` apart, with their ``distance_m``."""
    left = left.withColumn("_a", to_cartesian(left_point_col))
    right = right.withColumn("_b", to_cartesian(right_point_col))
    # Prefilter on chord length, which eliminates most candidates without any trigonometry.
    squared_chord = expr(
        " + ".join(
            f"(_a.{axis} - _b.{axis}) * (_a.{axis} - _b.{axis})" for axis in AXES
        )
    )
    candidates = _join_on_grid(left, col("_a"), right, col("_b"), radius_m)
    nearby_pairs = candidates.filter(
        squared_chord <= (radius_m + DISTANCE_TOLERANCE_M) ** 2
    ).drop("_a", "_b")
    return nearby_pairs.withColumn(
        "distance_m", distance_m(left_point_col, right_point_col)
    ).filter(col("distance_m") <= radius_m)


def compute_search_radii(df: DataFrame, point_col: str, radius_m: int) -> list[int]:
    """Return doubling radii up to ``radius_m``, for expanding searches that stop once they have enough matches.

    For sparse data, only ``radius_m`` is returned. For dense data, the first radius is small enough to match few points.
    """
    points = df.select(point_col).distinct()
    radii = [radius_m]
    while radii[0] > 0:
        cell_counts = points.groupBy(
            _cube(to_cartesian(point_col), 2 * radii[0])
        ).count()
        if cell_counts.filter(
            col("count") > (CROWDED_CUBE if len(radii) == 1 else QUIET_CUBE)
        ).isEmpty():
            break
        radii.insert(0, radii[0] // 2)
    return radii


def _aggregate_grid_cells(sites: DataFrame, cell_size: float) -> DataFrame:
    """Return one struct per non-empty grid cell, with its site count, bounding box and a representative site."""
    bbox_min = (F.min(f"space.{axis}").alias(axis) for axis in AXES)
    bbox_max = (F.max(f"space.{axis}").alias(axis) for axis in AXES)
    cell = struct(
        count("*").alias("sites"),
        F.min("home").alias("home"),
        struct(*bbox_min).alias("low"),
        struct(*bbox_max).alias("high"),
        *(min_by(f"point.{axis}", "node").alias(axis) for axis in COORDINATE_COLUMNS),
    )
    return (
        sites.groupBy(_cube(col("space"), cell_size))
        .agg(cell.alias("cell"))
        .select("cell")
    )


def _min_bbox_distance() -> Column:
    """Return a lower bound on the distance between any site in cell ``a`` and any site in cell ``b``."""
    squared_gaps = (
        f"pow(greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0), 2)"
        for axis in AXES
    )
    return expr(f"sqrt({' + '.join(squared_gaps)})")


def _expand_cell_pairs(
    cell_pairs: DataFrame, children: DataFrame, cell_size: float
) -> DataFrame:
    """Expand each pair of cells of width ``cell_size`` into all pairs of their ``children`` (sites or subcells)."""
    pairs = cell_pairs.select(
        *(_cube(col(f"{side}.low"), cell_size).alias(f"cube_{side}") for side in "ab")
    )
    for side in "ab":
        indexed_children = children.toDF(side).withColumn(
            f"cube_{side}", _cube(col(f"{side}.low"), cell_size)
        )
        pairs = pairs.join(disable_broadcast(indexed_children), f"cube_{side}")
    return pairs.select("a", "b")


def cluster_by_distance(
    sites: DataFrame, radius_m: float, max_direct_pairs: int = MAX_DIRECT_PAIRS
) -> DataFrame:
    """Assign a ``component`` to each site (``node``, ``point``) by single-linkage clustering within ``radius_m``.

    Enumerating all neighbours would be quadratic in dense areas. Instead, cells are small enough that all sites in
    a cell are neighbours, and edges are built only between cells. Most cell pairs are resolved by their
    representative sites or bounding boxes. Of the rest, sparse pairs are compared site by site, and dense pairs
    that are not yet connected are subdivided into smaller cells.
    """
    cell_size = radius_m / 2
    indexed_sites = sites.withColumn("space", to_cartesian("point")).withColumn(
        "cube", _cube(col("space"), cell_size)
    )
    indexed_sites = truncate_lineage(
        join_salted(
            indexed_sites,
            indexed_sites.groupBy("cube").agg(F.min("node").alias("home")),
            "cube",
        )
    )
    site_structs = indexed_sites.select(
        struct("home", col("space").alias("low"), "point.*")
    )
    cells = _aggregate_grid_cells(indexed_sites, cell_size)
    cell_pairs = _join_on_grid(
        cells.toDF("a"),
        col("a.low"),
        cells.toDF("b"),
        col("b.low"),
        radius_m + cell_size,
    )
    is_within_radius = distance_m("a", "b") <= radius_m
    edges = []
    while True:
        nearby_pairs = truncate_lineage(
            cell_pairs.filter(
                (col("a.home") < col("b.home"))
                & (_min_bbox_distance() <= radius_m + DISTANCE_TOLERANCE_M)
            )
        )
        is_sparse = (col("a.sites") <= max_direct_pairs / col("b.sites")) | lit(
            cell_size < DISTANCE_TOLERANCE_M
        )
        for candidates in (
            nearby_pairs,
            _expand_cell_pairs(
                nearby_pairs.filter(~is_within_radius & is_sparse),
                site_structs,
                cell_size,
            ),
        ):
            edges.append(
                candidates.filter(is_within_radius).selectExpr(
                    "a.home AS node", "b.home AS component"
                )
            )
        components = connected_components(union_all(edges))
        dense_pairs = nearby_pairs.filter(~is_within_radius & ~is_sparse).selectExpr(
            "a", "b", "a.home AS first", "b.home AS second"
        )
        if not dense_pairs.isEmpty():
            for node_col in ("first", "second"):
                dense_pairs = with_component(
                    dense_pairs, node_col, components, node_col
                )
            dense_pairs = dense_pairs.filter("first <> second")
        if dense_pairs.isEmpty():
            return with_component(indexed_sites, "home", components).select(
                *sites.columns, "component"
            )
        cell_pairs = _expand_cell_pairs(
            dense_pairs, _aggregate_grid_cells(indexed_sites, cell_size / 4), cell_size
        )
        edges = [components]
        cell_size = cell_size / 4
