"""Geospatial column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

# Mean Earth radius, approximate length of one degree, and valid coordinate ranges.
EARTH_RADIUS_M = 6_371_000
KM_PER_DEGREE = 111
LATITUDE_RANGE = (-90, 90)
LONGITUDE_RANGE = (-180, 180)


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. Missing values follow SQL null semantics."""
    return latitude.between(*LATITUDE_RANGE) & longitude.between(*LONGITUDE_RANGE)


def haversine_m(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    sin_lat = sin(radians(to_lat - from_lat) / 2)
    sin_lon = sin(radians(to_lon - from_lon) / 2)
    haversine = (
        sin_lat * sin_lat
        + cos(radians(from_lat)) * cos(radians(to_lat)) * sin_lon * sin_lon
    )
    # Clamp to [0, 1]: floating-point error can push the value outside the domain of asin(sqrt(x)).
    angle = 2 * asin(sqrt(least(greatest(haversine, lit(0.0)), lit(1.0))))
    return when(
        (from_lat + from_lon + to_lat + to_lon).isNotNull(), angle * EARTH_RADIUS_M
    )


def grid_cell(
    latitude: Column, longitude: Column, cells_per_degree: int
) -> dict[str, Column]:
    """Return the `cell_lat` and `cell_lon` indices of the grid cell containing a point."""
    return {
        "cell_lat": floor(latitude * cells_per_degree).try_cast("int"),
        "cell_lon": floor(longitude * cells_per_degree).try_cast("int"),
    }
