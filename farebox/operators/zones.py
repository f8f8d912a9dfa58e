"""Which zones hold each point, through a cover of grid cells per zone.

A zone is cut into cells of its own size, a power of two in degrees that puts at most 17
cells along each side of its bounding box.  Cells wholly inside settle their points at once;
border cells carry only those edges that a ray from a point of the cell can meet, so a point
is never held against a whole outline.  Points meet cells by an equi-join on the cell's key,
once for every cell size in use, of which there are a few dozen at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells along the longer side of a zone, about.
CELLS = 16


def _edges(ring: Column) -> Column:
    """Consecutive vertices of a closed ring as (x1, y1, x2, y2)."""
    return F.transform(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), lambda v, i: F.struct(
        F.get(ring, i)["x"].alias("x1"), F.get(ring, i)["y"].alias("y1"), v["x"].alias("x2"), v["y"].alias("y2")))


def _each_ring(parts: Column, change) -> Column:
    return F.transform(parts, lambda part: F.transform(part, change))


def _inside(parts: Column, x: Column, y: Column) -> Column:
    """Whether a point lies in a part's first ring and in none of its others; parts hold rings of edges."""
    def crossed(edge):
        above = (edge["y1"] > y) != (edge["y2"] > y)
        return above & (x < (edge["x2"] - edge["x1"]) * (y - edge["y1"]) / (edge["y2"] - edge["y1"]) + edge["x1"])

    odd = lambda ring: F.size(F.filter(ring, crossed)) % 2 == 1
    return F.exists(parts, lambda part: odd(F.get(part, F.lit(0))) & ~F.exists(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))), odd))


def zone_cells(zones: DataFrame) -> DataFrame:
    """Cells (level, cx, cy) of each zone's area; ``parts`` is null where a cell lies wholly inside.

    ``zones`` has zone_id, geometry_type and coordinates (parts, rings, vertices); only polygons have an area.
    """
    parts = _each_ring(F.filter("coordinates", lambda part: F.size(part) > 0), _edges)
    shapes = zones.where(F.col("geometry_type").isin("Polygon", "MultiPolygon") & F.col("coordinates").isNotNull()).select(
        "zone_id", parts.alias("parts"))
    edges = F.flatten(F.flatten("parts"))
    ends = lambda axis: F.concat(edges[f"{axis}1"], edges[f"{axis}2"])
    boxes = shapes.withColumns({"x0": F.array_min(ends("x")), "y0": F.array_min(ends("y")),
                                "x9": F.array_max(ends("x")), "y9": F.array_max(ends("y"))})
    extent = F.greatest(F.col("x9") - F.col("x0"), F.col("y9") - F.col("y0"))
    # Cell sides are powers of two, so that a point's cell is computed without rounding.
    boxes = boxes.where(extent > 0).withColumn("level", F.least(F.floor(F.log2(F.lit(float(CELLS)) / extent)), F.lit(40)).cast("int"))
    per_degree = F.pow(F.lit(2.0), F.col("level"))
    number = lambda name: F.floor(F.col(name) * per_degree)
    rows = boxes.withColumn("cy", F.explode(F.sequence(number("y0"), number("y9"))))
    low, high = F.col("cy") / per_degree, (F.col("cy") + 1) / per_degree
    meets_row = lambda e: (F.greatest(e["y1"], e["y2"]) >= low) & (F.least(e["y1"], e["y2"]) <= high)
    rows = rows.withColumn("parts", _each_ring(F.col("parts"), lambda ring: F.filter(ring, meets_row)))
    cells = rows.withColumn("cx", F.explode(F.sequence(number("x0"), number("x9"))))
    left, right = F.col("cx") / per_degree, (F.col("cx") + 1) / per_degree
    ahead = _each_ring(F.col("parts"), lambda ring: F.filter(ring, lambda e: F.greatest(e["x1"], e["x2"]) >= left))
    cells = cells.withColumn("parts", ahead)
    border = F.exists(F.flatten(F.flatten("parts")), lambda e: F.least(e["x1"], e["x2"]) <= right)
    cells = cells.withColumns({"border": border, "filled": _inside(F.col("parts"), (left + right) / 2, (low + high) / 2)})
    return cells.where("border or filled").select("zone_id", "level", "cx", "cy", F.when(F.col("border"), F.col("parts")).alias("parts"))


def containing_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """``points`` (longitude, latitude) with ``containing_zones``, the ids of all zones around each, ascending.

    Points at one spot are looked up once.  Points without a coordinate are left out.
    """
    cells = zone_cells(zones)
    levels = [r[0] for r in cells.select("level").distinct().collect()]
    points = points.where("longitude is not null and latitude is not null")
    if not levels:
        return points.withColumn("containing_zones", F.array().cast("array<bigint>"))
    spots = points.select(F.col("longitude").alias("px"), F.col("latitude").alias("py")).distinct().withColumn(
        "level", F.explode(F.array(*map(F.lit, levels))))
    per_degree = F.pow(F.lit(2.0), F.col("level"))
    spots = spots.withColumns({"cx": F.floor(F.col("px") * per_degree), "cy": F.floor(F.col("py") * per_degree)})
    inside = F.col("parts").isNull() | _inside(F.col("parts"), F.col("px"), F.col("py"))
    found = spots.join(cells, ["level", "cx", "cy"]).where(inside).groupBy("px", "py").agg(
        F.sort_array(F.collect_set("zone_id")).alias("containing_zones"))
    return points.join(found, (F.col("longitude") == F.col("px")) & (F.col("latitude") == F.col("py")), "left").drop("px", "py").withColumn(
        "containing_zones", F.coalesce("containing_zones", F.array().cast("array<bigint>")))
