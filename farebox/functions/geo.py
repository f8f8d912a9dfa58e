"""Web Mercator projection and planar geometry as column expressions.

Points are longitude/latitude doubles; polygons are
``array<array<array<struct<x, y>>>>`` (parts, rings, vertices), the first ring
of a part its shell and further rings holes.  Lengths and areas are planar in
EPSG:3857 metres, which stretch by 1/cos(latitude) along each axis.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6378137.0


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def mercator_x(lon) -> Column:
    return F.lit(EARTH_RADIUS) * F.radians(_c(lon))


def mercator_y(lat) -> Column:
    return F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(_c(lat)) / 2))


def inverse_mercator_lon(x) -> Column:
    return F.degrees(_c(x) / EARTH_RADIUS)


def inverse_mercator_lat(y) -> Column:
    return F.degrees(2 * F.atan(F.exp(_c(y) / EARTH_RADIUS)) - F.lit(math.pi / 2))


def project_ring(ring) -> Column:
    """Project a ring of lon/lat vertices to Web Mercator."""
    return F.transform(_c(ring), lambda v: F.struct(mercator_x(v["x"]).alias("x"),
                                                    mercator_y(v["y"]).alias("y")))


def project_polygons(coords) -> Column:
    return F.transform(_c(coords), lambda part: F.transform(part, project_ring))


def ring_area(ring) -> Column:
    """Absolute shoelace area of a closed ring."""
    r = _c(ring)
    n = F.size(r)
    cross = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), F.lit(0.0),
        lambda acc, i: acc + F.when(i < n, r[i - 1]["x"] * r[i]["y"] - r[i]["x"] * r[i - 1]["y"])
        .otherwise(F.lit(0.0)))
    return F.abs(cross) / 2


def ring_length(ring) -> Column:
    """Total length of the ring's edges."""
    r = _c(ring)
    n = F.size(r)
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), F.lit(0.0),
        lambda acc, i: acc + F.when(i < n, F.sqrt(F.pow(r[i]["x"] - r[i - 1]["x"], 2)
                                                  + F.pow(r[i]["y"] - r[i - 1]["y"], 2)))
        .otherwise(F.lit(0.0)))


def polygon_area(coords) -> Column:
    """Sum over parts of shell area minus hole areas."""
    def part_area(part):
        holes = F.aggregate(F.filter(part, lambda _r, i: i > 0), F.lit(0.0),
                            lambda acc, r: acc + ring_area(r))
        return F.when(F.size(part) > 0, ring_area(part[0]) - holes).otherwise(F.lit(0.0))
    return F.aggregate(_c(coords), F.lit(0.0), lambda acc, part: acc + part_area(part))


def polygon_perimeter(coords) -> Column:
    """Total edge length of all rings of all parts, holes included."""
    return F.aggregate(_c(coords), F.lit(0.0),
                       lambda acc, part: acc + F.aggregate(part, F.lit(0.0),
                                                           lambda a, r: a + ring_length(r)))


def planar_distance(x1, y1, x2, y2) -> Column:
    return F.sqrt(F.pow(_c(x1) - _c(x2), 2) + F.pow(_c(y1) - _c(y2), 2))
