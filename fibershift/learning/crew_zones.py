"""Cluster reservations into compact work zones for field crews, using k-means on latitude and longitude."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr, greatest, least

from fibershift.functions.geo import COORDINATE_COLUMNS, parse_valid_coordinates
from fibershift.session import truncate_lineage, create_small_df
from fibershift.sources.inventory import Inventory
from fibershift.storage import BatchTable, resolve_output_folder

Centre = tuple[float, float]

CENTRE_SCHEMA = "zone int, centre_latitude double, centre_longitude double"
# Stop once moving centres to their zone means would cut the sum of squared distances by at most this fraction.
CONVERGENCE_TOLERANCE = 0.002
MICRO_CLUSTERS_PER_ZONE = 8


class MicroCluster(NamedTuple):
    """The centre and point count of a micro-cluster."""

    centre: Centre
    size: int


def with_zone(points_df: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the ``zone`` and coordinates of the nearest centre, and the squared distance to it as ``cost``."""
    candidates = [
        f"named_struct('cost', pow(latitude - ({lat!r}D), 2) + pow(longitude - ({lon!r}D), 2), 'zone', {zone}, "
        f"'centre_latitude', {lat!r}D, 'centre_longitude', {lon!r}D)"
        for zone, (lat, lon) in enumerate(centres)
    ]
    nearest = f"array_min(CAST(array({', '.join(candidates)}) AS array<struct<cost double, {CENTRE_SCHEMA}>>))"
    return points_df.withColumn("nearest", expr(nearest)).select(
        *points_df.columns, "nearest.*"
    )


def _refine_centres(
    points_df: DataFrame, centres: list[Centre], num_zones: int
) -> list[Centre]:
    """Run Lloyd's algorithm to convergence, reseeding empty zones at the points farthest from their centres."""
    # Clamp the mean to [min, max] so that identical values average to exactly that value despite rounding.
    means = [
        least(greatest(avg(axis), F.min(axis)), F.max(axis))
        for axis in COORDINATE_COLUMNS
    ]
    previous_cost = math.inf
    while True:
        by_zone = with_zone(points_df, centres).groupBy("zone")
        zone_stats = by_zone.agg(
            count("*").alias("size"),
            F.sum("cost").alias("cost"),
            array(*means).alias("mean"),
            F.max(array("cost", *COORDINATE_COLUMNS)).alias("worst"),
        ).collect()
        cost = sum(row.cost for row in zone_stats)
        cost_reduction = sum(
            row.size * math.dist(row.mean, centres[row.zone]) ** 2 for row in zone_stats
        )
        outliers = sorted(
            (row.worst for row in zone_stats if row.cost > 0), reverse=True
        )[: num_zones - len(zone_stats)]
        if cost >= previous_cost or (
            not outliers and cost_reduction <= CONVERGENCE_TOLERANCE * cost
        ):
            return sorted(centres[row.zone] for row in zone_stats)
        centres = [tuple(row.mean) for row in zone_stats] + [
            (lat, lon) for _, lat, lon in outliers
        ]
        previous_cost = cost


def _merge_micro_clusters(clusters: list[MicroCluster], num_zones: int) -> list[Centre]:
    """Repeatedly merge the pair of clusters that least increases the sum of squared distances (Ward linkage)."""

    def merge_cost(pair: tuple[MicroCluster, MicroCluster]) -> float:
        a, b = pair
        return a.size * b.size / (a.size + b.size) * math.dist(a.centre, b.centre) ** 2

    while len(clusters) > num_zones:
        a, b = min(itertools.combinations(clusters, 2), key=merge_cost)
        lat, lon = (
            (x * a.size + y * b.size) / (a.size + b.size)
            for x, y in zip(a.centre, b.centre)
        )
        clusters = [
            *(cluster for cluster in clusters if cluster not in (a, b)),
            MicroCluster((lat, lon), a.size + b.size),
        ]
    return [cluster.centre for cluster in clusters]


def train_centres(points_df: DataFrame, num_zones: int, seed: int = 0) -> list[Centre]:
    """Fit centres for ``num_zones`` non-empty zones, sorted south to north; fewer only if there are too few points.

    With a small k, k-means often splits one town while merging two others. To avoid this, first fit many
    micro-clusters, merge them down to ``num_zones``, then refine the centres on all points.
    """
    if points_df.isEmpty():
        return []
    features_df = points_df.select(
        array_to_vector(array(*COORDINATE_COLUMNS)).alias("features")
    )
    model = KMeans(k=num_zones * MICRO_CLUSTERS_PER_ZONE, maxIter=5, seed=seed).fit(
        features_df
    )
    centres_and_sizes = zip(model.clusterCenters(), model.summary.clusterSizes)
    micro_clusters = [
        MicroCluster(tuple(centre.tolist()), size)
        for centre, size in centres_and_sizes
        if size
    ]
    return _refine_centres(
        points_df, _merge_micro_clusters(micro_clusters, num_zones), num_zones
    )


def learn_crew_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train: bool = True,
    zones: int = 12,
) -> DataFrame:
    """Assign a zone to every reservation with valid coordinates.

    The centres are saved to ``crew_zones``. When ``train`` is false, the latest saved centres are reused.
    """
    coordinates_df = parse_valid_coordinates(
        Inventory(spark, data_dir)["reservation_onu"]
    ).select("id_reservation_onu", "point.*")
    points_df = truncate_lineage(coordinates_df)
    centres_table = BatchTable(
        resolve_output_folder(spark, out_dir) / "crew_zones", CENTRE_SCHEMA
    )
    if train:
        centre_rows = [
            (zone, *centre)
            for zone, centre in enumerate(train_centres(points_df, zones))
        ]
        centres_table.append(create_small_df(spark, centre_rows, CENTRE_SCHEMA))
    centres = [
        (lat, lon)
        for _, lat, lon in sorted(centres_table.newest(required=True).collect())
    ]
    return with_zone(points_df, centres).drop("cost")
