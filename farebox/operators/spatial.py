"""Distributed spatial operators on point tables in Web Mercator metres.

Spatial joins are equi-joins on grid-cell keys plus an exact distance
filter, so Spark never plans a nested loop or a cartesian product:

* radius join -- cells of side r; one side is replicated to its 3x3
  neighbour cells, the other keeps its own cell; pairs closer than r are kept.
  Points sharing exact coordinates are collapsed to one weighted point first,
  and AQE splits a skewed cell.
* nearest neighbour -- the same 3x3 search with a cell side that doubles each
  round; a match is final once its distance is within the cell side (nothing
  outside the block can be closer).  Unresolved rows go to the next round;
  each round's result is checkpointed to the shared folder.
* raster sampling -- inverse affine transform to (row, col), then an equi-join
  on (raster_id, row, col).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import geo as G
from farebox.session import checkpoint_root

NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def located(df: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Rows with both coordinates, with Web Mercator ``x`` and ``y`` added."""
    return (df.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull())
            .withColumns({"x": G.mercator_x(lon), "y": G.mercator_y(lat)}))


def _cell(col: str, size: float) -> F.Column:
    return F.floor(F.col(col) / F.lit(size)).cast("long")


def _neighbour_cells(df: DataFrame, size: float) -> DataFrame:
    """Replicate each row to the 3x3 block of cells around its own."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in NEIGHBOURS])
    return (df.withColumn("_o", F.explode(offsets))
            .withColumn("_cx", _cell("x", size) + F.col("_o.dx"))
            .withColumn("_cy", _cell("y", size) + F.col("_o.dy"))
            .drop("_o"))


def radius_pairs(left: DataFrame, right: DataFrame, radius: float,
                 left_cols, right_cols) -> DataFrame:
    """All (left, right) pairs with planar distance strictly below ``radius``.

    ``left`` and ``right`` must carry ``x`` and ``y``.  The right side is
    replicated to neighbour cells; the left side is keyed by its own cell.
    """
    lcols = list(left_cols)
    rcols = list(right_cols)
    lhs = left.select(*lcols, F.col("x").alias("_lx"), F.col("y").alias("_ly"),
                      _cell("x", radius).alias("_cx"), _cell("y", radius).alias("_cy"))
    rhs = _neighbour_cells(right.select(*rcols, "x", "y"), radius) \
        .withColumnRenamed("x", "_rx").withColumnRenamed("y", "_ry")
    joined = lhs.join(rhs, ["_cx", "_cy"])
    return (joined.filter(G.planar_distance("_lx", "_ly", "_rx", "_ry") < radius)
            .select(*lcols, *rcols))


def count_within(points: DataFrame, targets: DataFrame, radius: float, key: str,
                 out_col: str = "poi_count") -> DataFrame:
    """Per ``key`` of ``points``, the number of ``targets`` closer than ``radius`` (0 if none).

    Targets sharing exact coordinates are first collapsed to one weighted
    point, and so are the distinct point locations, so repeated spots do not
    multiply the candidate pairs.
    """
    weighted = targets.groupBy("x", "y").agg(F.count(F.lit(1)).alias("_w"))
    spots = points.select("x", "y").distinct().withColumns({"px": F.col("x"), "py": F.col("y")})
    pairs = radius_pairs(spots, weighted, radius, ["px", "py"], ["_w"])
    per_spot = pairs.groupBy("px", "py").agg(F.sum("_w").alias(out_col))
    return (points.select(key, "x", "y")
            .join(per_spot, (F.col("x") == F.col("px")) & (F.col("y") == F.col("py")), "left")
            .select(key, F.coalesce(F.col(out_col), F.lit(0)).cast("bigint").alias(out_col)))


def near_any(points: DataFrame, targets: DataFrame, radius: float) -> DataFrame:
    """The rows of ``points`` closer than ``radius`` to any of ``targets``, each once; no pairs are built."""
    cells = _neighbour_cells(targets.select("x", "y").distinct(), radius).withColumnsRenamed({"x": "_rx", "y": "_ry"})
    own = points.withColumns({"_px": _cell("x", radius), "_py": _cell("y", radius)})
    near = (F.col("_px") == F.col("_cx")) & (F.col("_py") == F.col("_cy")) & (G.planar_distance("x", "y", "_rx", "_ry") < radius)
    return own.join(cells, near, "left_semi").drop("_px", "_py")


def pixel_centres(rasters: DataFrame, pixels: DataFrame) -> DataFrame:
    """``pixels`` of ``rasters`` in degrees or Web Mercator metres, with their centres' ``x`` and ``y`` in metres."""
    placed = pixels.join(rasters.where(F.col("crs").isin("EPSG:4326", "EPSG:3857")), "raster_id")
    across = F.col("x0") + (F.col("col") + 0.5) * F.col("pixel_width")
    down = F.col("y0") + (F.col("row") + 0.5) * F.col("pixel_height")
    metres = F.col("crs") == "EPSG:3857"
    return placed.select(*pixels.columns, F.when(metres, across).otherwise(G.mercator_x(across)).alias("x"),
                         F.when(metres, down).otherwise(G.mercator_y(down)).alias("y"))


def linked_groups(points: DataFrame, group: str, radius: float) -> DataFrame:
    """Pairs of groups with points closer than ``radius``: ``a``, ``b``, the number of such point pairs and their least distance.

    Points of one group at one spot stand as one with a weight; weights of a pair multiply.
    """
    spots = points.where(F.col(group).isNotNull()).groupBy(group, "x", "y").agg(F.count("*").alias("n"))
    own = spots.select(F.col(group).alias("a"), F.col("n").alias("_n"), F.col("x").alias("_ax"), F.col("y").alias("_ay"),
                       _cell("x", radius).alias("_cx"), _cell("y", radius).alias("_cy"))
    others = _neighbour_cells(spots.withColumnRenamed(group, "b"), radius)
    pairs = own.join(others, ["_cx", "_cy"]).where(F.col("a") < F.col("b")).withColumn(
        "distance", G.planar_distance("_ax", "_ay", "x", "y"))
    return pairs.where(F.col("distance") < radius).groupBy("a", "b").agg(
        F.sum(F.col("_n") * F.col("n")).alias("pairs"), F.min("distance").alias("distance"))


def nearest(points: DataFrame, targets: DataFrame, key: str, target_key: str,
            start_size: float | None = None) -> DataFrame:
    """Nearest target (smallest distance, then smallest target key) for every point.

    Returns ``key, nearest_<target_key>, distance`` for every point; both are
    null when there is no target.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    tgt = (targets.groupBy("x", "y").agg(F.min(target_key).alias("_tid"))
           .checkpoint(eager=True))
    stats = tgt.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"),
                    F.min("y").alias("y0"), F.max("y").alias("y1")).first()
    pts_stats = points.agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                           F.min("y").alias("y0"), F.max("y").alias("y1")).first()
    out_schema = T.StructType([T.StructField(key, points.schema[key].dataType),
                               T.StructField("nearest_id", tgt.schema["_tid"].dataType),
                               T.StructField("distance", T.DoubleType())])
    if stats["n"] == 0 or pts_stats["x0"] is None:
        return points.select(key, F.lit(None).cast(out_schema[1].dataType).alias("nearest_id"),
                             F.lit(None).cast("double").alias("distance"))
    span = max(stats["x1"], pts_stats["x1"]) - min(stats["x0"], pts_stats["x0"])
    span = max(span, max(stats["y1"], pts_stats["y1"]) - min(stats["y0"], pts_stats["y0"]), 1.0)
    if start_size is None:
        # The spacing of targets where most of them lie, so that one far-off target does not
        # widen the cells: most points resolve in the first rounds with a few candidates each.
        (xa, xb), (ya, yb) = tgt.approxQuantile(["x", "y"], [0.25, 0.75], 0.01)
        start_size = max(math.sqrt(max((xb - xa) * (yb - ya), 1.0) / stats["n"]), 0.5)
    size = start_size
    pending = points.select(key, "x", "y")
    found = []
    while True:
        final_round = size >= span
        lhs = pending.select(key, F.col("x").alias("_lx"), F.col("y").alias("_ly"),
                             _cell("x", size).alias("_cx"), _cell("y", size).alias("_cy"))
        rhs = _neighbour_cells(tgt, size).withColumnRenamed("x", "_rx").withColumnRenamed("y", "_ry")
        best = (lhs.join(rhs, ["_cx", "_cy"])
                .withColumn("_d", G.planar_distance("_lx", "_ly", "_rx", "_ry"))
                .groupBy(key).agg(F.min(F.struct("_d", "_tid")).alias("_b"))
                .select(key, F.col("_b._tid").alias("nearest_id"), F.col("_b._d").alias("distance")))
        if final_round:
            found.append(best)
            break
        done = best.filter(F.col("distance") < size).checkpoint(eager=True)
        found.append(done)
        pending = pending.join(done.select(key), key, "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        size *= 2
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def grid_bounds(points: DataFrame, size: float) -> dict:
    """Grid anchored at the minimum x and y: origin, cell counts (at least one) and size."""
    b = points.agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                   F.min("y").alias("y0"), F.max("y").alias("y1")).first()
    if b["x0"] is None:
        return {"x0": 0.0, "y0": 0.0, "nx": 0, "ny": 0, "size": size}
    nx = max(1, math.ceil((b["x1"] - b["x0"]) / size))
    ny = max(1, math.ceil((b["y1"] - b["y0"]) / size))
    return {"x0": b["x0"], "y0": b["y0"], "nx": nx, "ny": ny, "size": size}


def assign_cell(df: DataFrame, grid: dict) -> DataFrame:
    """Half-open cells; the maximum is clamped into the last cell so each point lands once."""
    s = grid["size"]
    ix = F.least(F.floor((F.col("x") - grid["x0"]) / s), F.lit(grid["nx"] - 1)).cast("int")
    iy = F.least(F.floor((F.col("y") - grid["y0"]) / s), F.lit(grid["ny"] - 1)).cast("int")
    return df.withColumns({"ix": ix, "iy": iy})


def dense_grid(spark, grid: dict) -> DataFrame:
    """Every cell of the grid, generated in parallel with ``spark.range``."""
    nx, ny, s = grid["nx"], grid["ny"], grid["size"]
    cells = spark.range(nx * ny).select((F.col("id") % nx).cast("int").alias("ix"),
                                        (F.col("id") / nx).cast("int").alias("iy"))
    return cells.withColumns({"cell_min_x": F.lit(grid["x0"]) + F.col("ix") * s,
                              "cell_min_y": F.lit(grid["y0"]) + F.col("iy") * s})


def grid_totals(points: DataFrame, grid: dict, value_col: str | None, out_col: str) -> DataFrame:
    """Per grid cell, empty ones included: the row count or the sum of ``value_col`` (0 if empty)."""
    spark = points.sparkSession
    agg = F.count(F.lit(1)) if value_col is None else F.coalesce(F.sum(value_col), F.lit(0))
    per_cell = assign_cell(points, grid).groupBy("ix", "iy").agg(agg.alias(out_col))
    area = grid["size"] ** 2 / 1e6
    return (dense_grid(spark, grid).join(per_cell, ["ix", "iy"], "left")
            .withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0)).cast("bigint"))
            .withColumn("area_km2", F.lit(area))
            .withColumn(out_col.replace("_count", "") + "_density" if out_col.endswith("_count")
                        else f"{out_col}_density", F.col(out_col) / F.lit(area)))


def raster_cells(points: DataFrame, rasters: DataFrame, key: str) -> DataFrame:
    """(point, raster, row, col) for every point and raster, in the raster's own CRS.

    Rasters are a table of metadata, one row per image, applied as literals.
    """
    meta = rasters.collect()
    if not meta:
        return None
    specs = F.array(*[F.struct(F.lit(r["raster_id"]).cast("long").alias("raster_id"),
                               F.lit(r["x0"]).alias("x0"), F.lit(r["y0"]).alias("y0"),
                               F.lit(r["pixel_width"]).alias("pw"),
                               F.lit(r["pixel_height"]).alias("ph"),
                               F.lit(r["crs"] == "EPSG:3857").alias("projected"))
                      for r in meta])
    per = points.select(key, "longitude", "latitude", "x", "y", F.explode(specs).alias("_r"))
    big_x = F.when(F.col("_r.projected"), F.col("x")).otherwise(F.col("longitude"))
    big_y = F.when(F.col("_r.projected"), F.col("y")).otherwise(F.col("latitude"))
    return per.select(key, F.col("_r.raster_id").alias("raster_id"),
                      F.floor((big_y - F.col("_r.y0")) / F.col("_r.ph")).alias("row"),
                      F.floor((big_x - F.col("_r.x0")) / F.col("_r.pw")).alias("col"))


def sample_rasters(points: DataFrame, rasters: DataFrame, pixels: DataFrame, key: str) -> DataFrame:
    """Per point, ``raster_values``: array of (raster_id, value) ordered by raster_id.

    The value is null outside the raster, where no pixel row exists, or
    where the pixel holds no data.
    """
    cells = raster_cells(points, rasters, key)
    value_type = T.ArrayType(T.StructType([T.StructField("raster_id", T.LongType()),
                                           T.StructField("value", T.DoubleType())]))
    if cells is None:
        return points.select(key, F.array().cast(value_type).alias("raster_values"))
    px = pixels.select("raster_id", F.col("row").cast("long"), F.col("col").cast("long"), "value")
    sampled = cells.join(px, ["raster_id", "row", "col"], "left")
    return (sampled.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("raster_id", "value"))).alias("raster_values")))


def reproject_points(df: DataFrame, source_crs: str, target_crs: str, x: str = "x", y: str = "y") -> DataFrame:
    """Move point columns between EPSG:4326 (lon/lat degrees) and EPSG:3857 (metres).

    Same source and target is a no-op; other pairs are not supported.
    """
    if source_crs == target_crs:
        return df
    if (source_crs, target_crs) == ("EPSG:4326", "EPSG:3857"):
        return df.withColumns({x: G.mercator_x(x), y: G.mercator_y(y)})
    if (source_crs, target_crs) == ("EPSG:3857", "EPSG:4326"):
        return df.withColumns({x: G.inverse_mercator_lon(x), y: G.inverse_mercator_lat(y)})
    raise ValueError(f"unsupported reprojection {source_crs} -> {target_crs}")
