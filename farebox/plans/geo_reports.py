"""Geospatial jobs: zone geometry, density grids, walking access and stop enrichment.

Coordinates are projected to Web Mercator metres; see
``farebox.operators.spatial`` for how the joins avoid nested loops.  The
``*_SQL`` constants state the same results in SQL (spatial ones by brute
force over all pairs, which is only sensible on small test tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import geo as G
from farebox.operators import spatial as S
from farebox.operators import zones as Z
from farebox.operators.records import distinct_records
from farebox.session import fresh_path
from farebox.sources.files import read_source, save_table

WALK_RADIUS_M = 500.0
CELL_SIZE_M = 1000.0

_R = "6378137.0"
_X = f"{_R} * radians(longitude)"
_Y = f"{_R} * ln(tan(pi() / 4 + radians(latitude) / 2))"
_LOCATED_STOPS = f"(SELECT *, {_X} AS x, {_Y} AS y FROM stops WHERE longitude IS NOT NULL AND latitude IS NOT NULL)"
_LOCATED_POIS = f"(SELECT *, {_X} AS x, {_Y} AS y FROM pois WHERE longitude IS NOT NULL AND latitude IS NOT NULL)"


def _stops(spark, data_dir):
    return S.located(read_source(spark, data_dir, "stops"))


def _pois(spark, data_dir):
    return S.located(read_source(spark, data_dir, "pois"))


def _stop_ridership(spark, data_dir) -> DataFrame:
    """Per stop_id: ridership sum and distinct records (pre-aggregated before any join)."""
    trips = distinct_records(read_source(spark, data_dir, "trip_records"), ["stop_id", "ridership"])
    return (trips.filter(F.col("stop_id").isNotNull()).groupBy("stop_id")
            .agg(F.coalesce(F.sum("ridership"), F.lit(0)).alias("ridership_sum"),
                 F.count(F.lit(1)).alias("records")))


def zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = read_source(spark, data_dir, "service_zones").filter(F.col("coordinates").isNotNull())
    projected = G.project_polygons("coordinates")
    is_point = F.col("geometry_type") == "Point"
    return zones.select(
        "zone_id", "geometry_type",
        F.when(is_point, F.lit(0.0)).otherwise(G.polygon_area(projected)).alias("area_m2"),
        F.when(is_point, F.lit(0.0)).otherwise(G.polygon_perimeter(projected)).alias("perimeter_m"))


ZONE_AREA_PERIMETER_SQL = """
WITH z AS (SELECT zone_id, geometry_type, coordinates FROM service_zones WHERE coordinates IS NOT NULL),
parts AS (SELECT zone_id, unnest(coordinates) AS part, generate_subscripts(coordinates, 1) AS pi FROM z),
rings AS (SELECT zone_id, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM parts),
verts AS (SELECT zone_id, pi, ri, unnest(ring) AS v, generate_subscripts(ring, 1) AS vi FROM rings),
proj AS (SELECT zone_id, pi, ri, vi, 6378137.0 * radians(v.x) AS x,
           6378137.0 * ln(tan(pi() / 4 + radians(v.y) / 2)) AS y FROM verts),
edges AS (SELECT zone_id, pi, ri, x, y, lead(x) OVER w AS x2, lead(y) OVER w AS y2 FROM proj
          WINDOW w AS (PARTITION BY zone_id, pi, ri ORDER BY vi)),
ring_stats AS (SELECT zone_id, pi, ri, abs(sum(x * y2 - x2 * y)) / 2 AS area,
                 sum(sqrt(pow(x2 - x, 2) + pow(y2 - y, 2))) AS len
               FROM edges WHERE x2 IS NOT NULL GROUP BY 1, 2, 3),
per_zone AS (SELECT zone_id, sum(CASE WHEN ri = 1 THEN area ELSE -area END) AS area, sum(len) AS len
             FROM ring_stats GROUP BY 1)
SELECT z.zone_id, z.geometry_type,
  CASE WHEN z.geometry_type = 'Point' THEN 0.0 ELSE coalesce(p.area, 0.0) END AS area_m2,
  CASE WHEN z.geometry_type = 'Point' THEN 0.0 ELSE coalesce(p.len, 0.0) END AS perimeter_m
FROM z LEFT JOIN per_zone p USING (zone_id)"""


def zone_area_perimeter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area (holes subtracted, parts summed) and perimeter of each zone, in metres."""
    return zone_geometry(spark, data_dir)


STOP_DENSITY_GRID_SQL = f"""
WITH s AS {_LOCATED_STOPS},
b AS (SELECT min(x) x0, min(y) y0, greatest(1, CAST(ceil((max(x) - min(x)) / 1000.0) AS BIGINT)) nx,
        greatest(1, CAST(ceil((max(y) - min(y)) / 1000.0) AS BIGINT)) ny FROM s),
c AS (SELECT CAST(least(floor((x - x0) / 1000.0), nx - 1) AS INT) ix,
             CAST(least(floor((y - y0) / 1000.0), ny - 1) AS INT) iy, count(*) n FROM s, b GROUP BY 1, 2),
g AS (SELECT CAST(i % nx AS INT) ix, CAST(i // nx AS INT) iy, x0, y0 FROM b, range(nx * ny) t(i))
SELECT g.ix, g.iy, x0 + g.ix * 1000.0 AS cell_min_x, y0 + g.iy * 1000.0 AS cell_min_y,
  coalesce(n, 0) AS stop_count, 1.0 AS area_km2, coalesce(n, 0) / 1.0 AS stop_density
FROM g LEFT JOIN c ON g.ix = c.ix AND g.iy = c.iy"""


def stop_density_grid(spark: SparkSession, data_dir: str, cell_size: float = CELL_SIZE_M) -> DataFrame:
    """Stops per grid cell (empty cells included) over the located stops' extent."""
    stops = _stops(spark, data_dir)
    grid = S.grid_bounds(stops, cell_size)
    out = S.grid_totals(stops, grid, None, "stop_count")
    return out.select("ix", "iy", "cell_min_x", "cell_min_y", "stop_count", "area_km2", "stop_density")


RIDERSHIP_HEATMAP_GRID_SQL = f"""
WITH s AS {_LOCATED_STOPS},
r AS (SELECT stop_id, coalesce(sum(ridership), 0) AS rs FROM (SELECT DISTINCT * FROM trip_records) t
      WHERE stop_id IS NOT NULL GROUP BY 1),
b AS (SELECT min(x) x0, min(y) y0, greatest(1, CAST(ceil((max(x) - min(x)) / 1000.0) AS BIGINT)) nx,
        greatest(1, CAST(ceil((max(y) - min(y)) / 1000.0) AS BIGINT)) ny FROM s),
c AS (SELECT CAST(least(floor((x - x0) / 1000.0), nx - 1) AS INT) ix,
             CAST(least(floor((y - y0) / 1000.0), ny - 1) AS INT) iy, sum(r.rs) n
      FROM s JOIN r USING (stop_id), b GROUP BY 1, 2),
g AS (SELECT CAST(i % nx AS INT) ix, CAST(i // nx AS INT) iy, x0, y0 FROM b, range(nx * ny) t(i))
SELECT g.ix, g.iy, x0 + g.ix * 1000.0 AS cell_min_x, y0 + g.iy * 1000.0 AS cell_min_y,
  CAST(coalesce(n, 0) AS BIGINT) AS ridership, 1.0 AS area_km2, coalesce(n, 0) / 1.0 AS ridership_density
FROM g LEFT JOIN c ON g.ix = c.ix AND g.iy = c.iy"""


def ridership_heatmap_grid(spark: SparkSession, data_dir: str, cell_size: float = CELL_SIZE_M) -> DataFrame:
    """Total ridership per grid cell, counter records placed at their (located) stops."""
    stops = _stops(spark, data_dir)
    grid = S.grid_bounds(stops, cell_size)
    weighted = stops.join(_stop_ridership(spark, data_dir), "stop_id")
    out = S.grid_totals(weighted, grid, "ridership_sum", "ridership")
    return out.select("ix", "iy", "cell_min_x", "cell_min_y", "ridership", "area_km2",
                      "ridership_density")


POI_ACCESS_WITHIN_RADIUS_SQL = f"""
WITH s AS {_LOCATED_STOPS}, p AS {_LOCATED_POIS}
SELECT s.stop_id, count(p.poi_id) AS poi_count,
  100.0 * count(p.poi_id) / (SELECT count(*) FROM p) AS poi_percentage
FROM s LEFT JOIN p ON sqrt(pow(s.x - p.x, 2) + pow(s.y - p.y, 2)) < 500.0
GROUP BY 1"""


def poi_access_within_radius(spark: SparkSession, data_dir: str, radius: float = WALK_RADIUS_M) -> DataFrame:
    """Places within walking distance of every located stop, and their share of all located places."""
    stops = _stops(spark, data_dir)
    pois = _pois(spark, data_dir)
    total = pois.count()
    counts = S.count_within(stops, pois, radius, "stop_id")
    return counts.withColumn(
        "poi_percentage", F.try_divide(F.col("poi_count") * 100.0, F.lit(total).cast("double")))


STOP_ACCESS_VS_RIDERSHIP_SQL = f"""
WITH s AS {_LOCATED_STOPS}, p AS {_LOCATED_POIS},
a AS (SELECT s.stop_id, count(p.poi_id) AS poi_count FROM s
      LEFT JOIN p ON sqrt(pow(s.x - p.x, 2) + pow(s.y - p.y, 2)) < 500.0 GROUP BY 1),
r AS (SELECT stop_id, coalesce(sum(ridership), 0) AS rs, count(*) AS n
      FROM (SELECT DISTINCT * FROM trip_records) t WHERE stop_id IS NOT NULL GROUP BY 1)
SELECT a.stop_id, poi_count, CAST(coalesce(rs, 0) AS BIGINT) AS ridership_sum, coalesce(n, 0) AS records,
  CAST(rs AS DOUBLE) / nullif(coalesce(n, 0), 0) AS ridership_per_record
FROM a LEFT JOIN r USING (stop_id)"""


def stop_access_vs_ridership(spark: SparkSession, data_dir: str, radius: float = WALK_RADIUS_M) -> DataFrame:
    """Each located stop's walkable places next to its ridership and records."""
    stops = _stops(spark, data_dir)
    counts = S.count_within(stops, _pois(spark, data_dir), radius, "stop_id")
    rider = _stop_ridership(spark, data_dir)
    return (counts.join(rider, "stop_id", "left")
            .select("stop_id", "poi_count",
                    F.coalesce("ridership_sum", F.lit(0)).cast("bigint").alias("ridership_sum"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.try_divide(F.col("ridership_sum").cast("double"),
                                 F.nullif(F.col("records"), F.lit(0))).alias("ridership_per_record")))


ZONE_STOP_DENSITY_SQL = f"""
WITH za AS ({ZONE_AREA_PERIMETER_SQL}),
r AS (SELECT stop_id, coalesce(sum(ridership), 0) AS rs FROM (SELECT DISTINCT * FROM trip_records) t
      WHERE stop_id IS NOT NULL GROUP BY 1),
s AS (SELECT st.zone_id, count(*) AS stop_count, coalesce(sum(r.rs), 0) AS rs
      FROM stops st LEFT JOIN r USING (stop_id) WHERE st.zone_id IS NOT NULL GROUP BY 1)
SELECT z.zone_id, za.area_m2 / 1e6 AS area_km2, coalesce(s.stop_count, 0) AS stop_count,
  CAST(coalesce(s.rs, 0) AS BIGINT) AS ridership_sum,
  coalesce(s.stop_count, 0) / nullif(za.area_m2 / 1e6, 0) AS stops_per_km2,
  coalesce(s.rs, 0) / nullif(za.area_m2 / 1e6, 0) AS ridership_per_km2
FROM service_zones z LEFT JOIN za USING (zone_id) LEFT JOIN s USING (zone_id)"""


def zone_stop_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops and ridership per service zone, scaled by the zone's area."""
    zones = read_source(spark, data_dir, "service_zones").select("zone_id")
    areas = zone_geometry(spark, data_dir).select("zone_id", (F.col("area_m2") / 1e6).alias("area_km2"))
    stops = read_source(spark, data_dir, "stops").select("stop_id", "zone_id").filter(
        F.col("zone_id").isNotNull())
    per_stop = stops.join(_stop_ridership(spark, data_dir), "stop_id", "left")
    per_zone = per_stop.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("stop_count"),
        F.coalesce(F.sum("ridership_sum"), F.lit(0)).alias("ridership_sum"))
    area = F.nullif(F.col("area_km2"), F.lit(0.0))
    return (zones.join(areas, "zone_id", "left").join(per_zone, "zone_id", "left")
            .select("zone_id", "area_km2",
                    F.coalesce("stop_count", F.lit(0)).cast("bigint").alias("stop_count"),
                    F.coalesce("ridership_sum", F.lit(0)).cast("bigint").alias("ridership_sum"),
                    F.try_divide(F.coalesce("stop_count", F.lit(0)).cast("double"), area)
                    .alias("stops_per_km2"),
                    F.try_divide(F.coalesce("ridership_sum", F.lit(0)).cast("double"), area)
                    .alias("ridership_per_km2")))


ROUTE_CATCHMENT_POIS_SQL = f"""
WITH s AS {_LOCATED_STOPS}, p AS {_LOCATED_POIS},
pr AS (SELECT s.route_id, s.stop_id, p.poi_id, p.category FROM s JOIN p
       ON sqrt(pow(s.x - p.x, 2) + pow(s.y - p.y, 2)) < 500.0 WHERE s.route_id IS NOT NULL)
SELECT route_id, category, count(DISTINCT poi_id) AS pois, count(DISTINCT stop_id) AS stops_reaching
FROM pr GROUP BY 1, 2"""


def route_catchment_pois(spark: SparkSession, data_dir: str, radius: float = WALK_RADIUS_M) -> DataFrame:
    """Per route and place category: places within walking distance of the route's stops."""
    stops = _stops(spark, data_dir).filter(F.col("route_id").isNotNull())
    pairs = S.radius_pairs(stops, _pois(spark, data_dir), radius, ["route_id", "stop_id"],
                           ["poi_id", "category"])
    pois = (pairs.select("route_id", "category", "poi_id").distinct()
            .groupBy("route_id", "category").agg(F.count(F.lit(1)).alias("pois")))
    reach = (pairs.select("route_id", "category", "stop_id").distinct()
             .groupBy("route_id", "category").agg(F.count(F.lit(1)).alias("stops_reaching")))
    return pois.join(reach, ["route_id", "category"])


STOP_GEO_ENRICHMENT_SQL = f"""
WITH s AS {_LOCATED_STOPS}, p AS {_LOCATED_POIS},
n AS (SELECT stop_id, poi_id, d FROM (
        SELECT s.stop_id, p.poi_id, sqrt(pow(s.x - p.x, 2) + pow(s.y - p.y, 2)) AS d,
          row_number() OVER (PARTITION BY s.stop_id ORDER BY sqrt(pow(s.x - p.x, 2) + pow(s.y - p.y, 2)), p.poi_id) AS k
        FROM s, p) q WHERE k = 1),
rv AS (SELECT s.stop_id, list({{'raster_id': r.raster_id, 'value': px.value}} ORDER BY r.raster_id) AS raster_values
       FROM s CROSS JOIN rasters r LEFT JOIN pixels px ON px.raster_id = r.raster_id
         AND px.row = floor(((CASE WHEN r.crs = 'EPSG:3857' THEN s.y ELSE s.latitude END) - r.y0) / r.pixel_height)
         AND px.col = floor(((CASE WHEN r.crs = 'EPSG:3857' THEN s.x ELSE s.longitude END) - r.x0) / r.pixel_width)
       GROUP BY 1)
SELECT s.stop_id, s.longitude, s.latitude, s.x, s.y, n.poi_id AS nearest_poi_id, n.d AS distance_to_nearest_poi,
  rv.raster_values
FROM s LEFT JOIN n USING (stop_id) LEFT JOIN rv USING (stop_id)"""


def stop_geo_enrichment(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Located stops with Mercator x/y, nearest place and raster values; written as a table."""
    stops = _stops(spark, data_dir).select("stop_id", "longitude", "latitude", "x", "y")
    near = S.nearest(stops, _pois(spark, data_dir), "stop_id", "poi_id")
    values = S.sample_rasters(stops, read_source(spark, data_dir, "rasters"),
                              read_source(spark, data_dir, "pixels"), "stop_id")
    out = (stops.join(near, "stop_id", "left").join(values, "stop_id", "left")
           .select("stop_id", "longitude", "latitude", "x", "y",
                   F.col("nearest_id").alias("nearest_poi_id"),
                   F.col("distance").alias("distance_to_nearest_poi"), "raster_values"))
    path = out_path or fresh_path(spark, "processed", "stops_enriched")
    save_table(out, path, "parquet")
    return spark.read.parquet(path)


STOP_ZONE_CHECK_SQL = """
WITH s AS (SELECT * FROM stops WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
parts AS (SELECT zone_id, unnest(coordinates) AS part, generate_subscripts(coordinates, 1) AS pi FROM service_zones
          WHERE geometry_type IN ('Polygon', 'MultiPolygon') AND coordinates IS NOT NULL),
rings AS (SELECT zone_id, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM parts),
verts AS (SELECT zone_id, pi, ri, unnest(ring) AS v, generate_subscripts(ring, 1) AS vi FROM rings),
edges AS (SELECT zone_id, pi, ri, v.x AS x1, v.y AS y1, lead(v.x) OVER w AS x2, lead(v.y) OVER w AS y2 FROM verts
          WINDOW w AS (PARTITION BY zone_id, pi, ri ORDER BY vi)),
odd AS (SELECT stop_id, e.zone_id, pi, ri FROM s JOIN edges e ON (y1 > latitude) != (y2 > latitude)
          AND longitude < (x2 - x1) * (latitude - y1) / (y2 - y1) + x1
        GROUP BY 1, 2, 3, 4 HAVING count(*) % 2 = 1),
held AS (SELECT stop_id, list(DISTINCT zone_id ORDER BY zone_id) AS zones
         FROM (SELECT stop_id, zone_id FROM odd GROUP BY stop_id, zone_id, pi HAVING min(ri) = 1 AND max(ri) = 1) q GROUP BY 1)
SELECT s.stop_id, s.zone_id, coalesce(zones, []) AS containing_zones,
  CASE WHEN s.zone_id IS NOT NULL THEN list_contains(coalesce(zones, []), s.zone_id) END AS zone_agrees
FROM s LEFT JOIN held USING (stop_id)"""


def stop_zone_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service zones around each located stop, and whether the recorded zone is one of them."""
    stops = read_source(spark, data_dir, "stops").select("stop_id", "zone_id", "longitude", "latitude")
    found = Z.containing_zones(stops, read_source(spark, data_dir, "service_zones"))
    return found.select("stop_id", "zone_id", "containing_zones",
                        F.expr("array_contains(containing_zones, zone_id)").alias("zone_agrees"))


POPULATION_STOP_COVERAGE_SQL = f"""
WITH s AS {_LOCATED_STOPS},
r AS (SELECT * FROM rasters WHERE band_name = 'population_density' AND crs IN ('EPSG:4326', 'EPSG:3857')),
c AS (SELECT raster_id, row, col, value, crs, x0 + (col + 0.5) * pixel_width AS a, y0 + (row + 0.5) * pixel_height AS b
      FROM (SELECT DISTINCT * FROM pixels) JOIN r USING (raster_id) WHERE value IS NOT NULL),
m AS (SELECT raster_id, row, col, value, CASE WHEN crs = 'EPSG:3857' THEN a ELSE {_R} * radians(a) END AS x,
        CASE WHEN crs = 'EPSG:3857' THEN b ELSE {_R} * ln(tan(pi() / 4 + radians(b) / 2)) END AS y FROM c),
t AS (SELECT *, EXISTS (SELECT 1 FROM s WHERE sqrt(pow(s.x - m.x, 2) + pow(s.y - m.y, 2)) < 500.0) AS near FROM m)
SELECT raster_id, count(value) AS pixels, count(CASE WHEN near THEN 1 END) AS covered_pixels,
  coalesce(sum(CASE WHEN near THEN value END), 0) / nullif(sum(value), 0) AS covered_share
FROM r LEFT JOIN t USING (raster_id) GROUP BY 1"""


def population_stop_coverage(spark: SparkSession, data_dir: str, radius: float = WALK_RADIUS_M) -> DataFrame:
    """Per population raster, the pixels and the share of people within walking distance of a stop."""
    rasters = read_source(spark, data_dir, "rasters").where("band_name = 'population_density' and crs in ('EPSG:4326', 'EPSG:3857')")
    pixels = read_source(spark, data_dir, "pixels").where("value is not null").distinct()
    centres = S.pixel_centres(rasters, pixels)
    total = centres.groupBy("raster_id").agg(F.count("*").alias("pixels"), F.sum("value").alias("people"))
    near = S.near_any(centres, _stops(spark, data_dir), radius).groupBy("raster_id").agg(
        F.count("*").alias("covered_pixels"), F.sum("value").alias("covered"))
    none = F.lit(0).cast("bigint")
    return rasters.select("raster_id").join(total, "raster_id", "left").join(near, "raster_id", "left").select(
        "raster_id", F.coalesce("pixels", none).alias("pixels"), F.coalesce("covered_pixels", none).alias("covered_pixels"),
        F.try_divide(F.coalesce("covered", F.lit(0.0)), F.col("people")).alias("covered_share"))


ROUTE_TRANSFER_LINKS_SQL = f"""
WITH s AS {_LOCATED_STOPS}
SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS stop_pairs,
  min(sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2))) AS min_distance_m
FROM s a JOIN s b ON a.route_id < b.route_id AND sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) < 500.0
GROUP BY 1, 2"""


def route_transfer_links(spark: SparkSession, data_dir: str, radius: float = WALK_RADIUS_M) -> DataFrame:
    """Pairs of routes with stops within walking distance, the number of such stop pairs and the shortest way."""
    return S.linked_groups(_stops(spark, data_dir), "route_id", radius).select(
        F.col("a").alias("route_a"), F.col("b").alias("route_b"), F.col("pairs").alias("stop_pairs"),
        F.col("distance").alias("min_distance_m"))
