"""Geospatial helpers using Earth-centred Cartesian coordinates, in metres.

A 3D grid over these coordinates avoids discontinuity at the date line and distortion at the poles.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    getbit,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def point(lat: Column | str, lng: Column | str) -> Column:
    """Convert latitude and longitude in degrees to an ``(x, y, z)`` struct."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    return struct(
        (EARTH_RADIUS_M * cos(lat_rad) * cos(lng_rad)).alias("x"),
        (EARTH_RADIUS_M * cos(lat_rad) * sin(lng_rad)).alias("y"),
        (EARTH_RADIUS_M * sin(lat_rad)).alias("z"),
    )


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two points, rounded to the nearest metre."""
    return _arc_length_m([a[axis] - b[axis] for axis in AXES])


def distance_to_box_m(origin: Column, box_min: Column, box_max: Column) -> Column:
    """Return a lower bound on :func:`distance_m` from ``origin`` to any point in a bounding box."""
    return _arc_length_m(
        [
            greatest(box_min[i] - origin[i], origin[i] - box_max[i], lit(0.0))
            for i in AXES
        ]
    )


def midpoint(a: Column, b: Column) -> Column:
    """Return the midpoint of the straight line between two points."""
    return struct(*[((a[axis] + b[axis]) / 2).alias(axis) for axis in AXES])


def cell(position: Column, cell_size_m: float) -> Column:
    """Return the cubic grid cell with edge length ``cell_size_m`` that contains a point."""
    return struct(*[floor(position[axis] / cell_size_m).alias(axis) for axis in AXES])


def neighbour_cells(position: Column, cell_size_m: float) -> Column:
    """Return the eight grid cells that cover a radius of ``cell_size_m / 2`` around a point."""
    x, y, z = (floor(position[axis] / cell_size_m - 0.5) for axis in AXES)
    return transform(
        sequence(lit(0), lit(7)),
        lambda corner: struct(
            (x + getbit(corner, lit(0))).alias("x"),
            (y + getbit(corner, lit(1))).alias("y"),
            (z + getbit(corner, lit(2))).alias("z"),
        ),
    )


def _arc_length_m(offsets: list[Column]) -> Column:
    dx, dy, dz = offsets
    half_chord = sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_M)
    length_m = 2 * EARTH_RADIUS_M * asin(least(half_chord, lit(1.0)))
    return floor(length_m + 0.5).cast("int")
