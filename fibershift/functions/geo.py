"""Geospatial helpers for coordinates and distances, using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

from fibershift.functions.columns import ColumnOrName, as_column
from fibershift.functions.numbers import is_plain_decimal

EARTH_RADIUS_M = 6_371_000.0
COORDINATE_COLUMNS = ("latitude", "longitude")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def is_at_origin(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are 0, the source's sentinel for an unknown location."""
    return (latitude == 0) & (longitude == 0)


def parse_valid_coordinates(df: DataFrame, output_column: str = "point") -> DataFrame:
    """Keep rows with valid coordinates and replace the string coordinate columns with a struct of doubles."""
    latitude, longitude = (col(axis).try_cast("double") for axis in COORDINATE_COLUMNS)
    is_well_formed = is_plain_decimal("latitude") & is_plain_decimal("longitude")
    valid_df = df.filter(
        is_well_formed
        & is_valid_coordinate(latitude, longitude)
        & ~is_at_origin(latitude, longitude)
    )
    point = struct(latitude.alias("latitude"), longitude.alias("longitude"))
    return valid_df.withColumn(output_column, point).drop(*COORDINATE_COLUMNS)


def distance_m(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Compute the great-circle distance in metres between two points using the haversine formula."""
    a, b = as_column(point_a), as_column(point_b)
    lat_term, lon_term = (
        F.pow(sin(radians(b[axis] - a[axis]) / 2), 2) for axis in COORDINATE_COLUMNS
    )
    haversine = (
        lat_term + cos(radians(a["latitude"])) * cos(radians(b["latitude"])) * lon_term
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def round_to_metres(distance: ColumnOrName) -> Column:
    """Round a distance half up to the nearest whole metre."""
    return floor(as_column(distance) + 0.5).cast("int")


def to_cartesian(point: ColumnOrName) -> Column:
    """Convert a point to Earth-centred x, y and z in metres, avoiding edge cases at the poles and the antimeridian."""
    latitude, longitude = (
        radians(as_column(point)[axis]) for axis in COORDINATE_COLUMNS
    )
    return struct(
        (EARTH_RADIUS_M * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_M * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_M * sin(latitude)).alias("z"),
    )
