"""Geospatial expressions for latitude/longitude positions (degrees) and projected map points (feet)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    greatest,
    radians,
    sin,
    sqrt,
    struct,
    tan,
    when,
)

from curbstop.settings import LambertConformalConic, ServiceArea

POINT_DECIMALS = 1


def is_suspect_position(
    latitude: Column, longitude: Column, area: ServiceArea
) -> Column:
    """Check whether a position is null, NaN or outside the service area. Never returns null."""
    in_bounds = latitude.between(area.south, area.north) & longitude.between(
        area.west, area.east
    )
    return ~in_bounds.eqNullSafe(True)


def project_coordinates(
    latitude: Column, longitude: Column, projection: LambertConformalConic
) -> tuple[Column, Column]:
    """Project latitude and longitude to rounded planar x and y. Both are null if the coordinates are invalid."""
    e = projection.eccentricity
    n = projection.cone_constant
    phi = radians(latitude)
    e_sin = sin(phi) * e
    t = tan(math.pi / 4 - phi / 2) / F.pow((1 - e_sin) / (1 + e_sin), e / 2)
    radius = F.pow(t, n) * projection.radius_scale
    angle = radians(longitude - projection.central_meridian) * n
    x = radius * sin(angle) + projection.false_easting
    y = (projection.false_northing + projection.origin_radius) - radius * cos(angle)
    is_valid = (F.abs(latitude) < 90) & (F.abs(longitude) <= 180)
    return when(is_valid, F.round(x, POINT_DECIMALS)), when(
        is_valid, F.round(y, POINT_DECIMALS)
    )


def is_point_set(x: Column | str, y: Column | str) -> Column:
    """Check whether both coordinates are set. Null and zero both mean "unknown". Never returns null."""
    return ((F.abs(x) > 0) & (F.abs(y) > 0)).eqNullSafe(True)


def is_valid_point(x: Column | str, y: Column | str) -> Column:
    """Check whether a point is set and finite, and so usable in distance calculations. Never returns null."""
    return is_point_set(x, y) & (greatest(F.abs(x), F.abs(y)) < math.inf)


def length(dx: Column, dy: Column) -> Column:
    """Compute the Euclidean length of an offset. Monotonic in |dx| and |dy|, even with floating-point rounding."""
    return sqrt(dx * dx + dy * dy)


def distance(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Compute the Euclidean distance between the points in the named columns."""
    return length(col(x1) - col(x2), col(y1) - col(y2))


def make_point(x: Column, y: Column) -> Column:
    """Build the layer's point struct from x and y."""
    return struct(x.alias("x"), y.alias("y"))
