"""Geospatial jobs against SQL (brute force over all pairs) and hand-made geometries."""

import math
import random

import pytest
from pyspark.sql import functions as F

from farebox.functions import geo as G
from farebox.operators import spatial as S
from farebox.operators import zones as Z
from farebox.plans import geo_reports as P
from tests.helpers import assert_same

CASES = [
    (P.stop_density_grid, P.STOP_DENSITY_GRID_SQL),
    (P.ridership_heatmap_grid, P.RIDERSHIP_HEATMAP_GRID_SQL),
    (P.poi_access_within_radius, P.POI_ACCESS_WITHIN_RADIUS_SQL),
    (P.stop_access_vs_ridership, P.STOP_ACCESS_VS_RIDERSHIP_SQL),
    (P.route_catchment_pois, P.ROUTE_CATCHMENT_POIS_SQL),
    (P.stop_geo_enrichment, P.STOP_GEO_ENRICHMENT_SQL),
    (P.zone_area_perimeter, P.ZONE_AREA_PERIMETER_SQL),
    (P.zone_stop_density, P.ZONE_STOP_DENSITY_SQL),
    (P.stop_zone_check, P.STOP_ZONE_CHECK_SQL),
    (P.population_stop_coverage, P.POPULATION_STOP_COVERAGE_SQL),
    (P.route_transfer_links, P.ROUTE_TRANSFER_LINKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


SF001_CASES = [(P.poi_access_within_radius, P.POI_ACCESS_WITHIN_RADIUS_SQL),
               (P.stop_geo_enrichment, P.STOP_GEO_ENRICHMENT_SQL),
               (P.zone_stop_density, P.ZONE_STOP_DENSITY_SQL),
               (P.stop_zone_check, P.STOP_ZONE_CHECK_SQL),
               (P.population_stop_coverage, P.POPULATION_STOP_COVERAGE_SQL),
               (P.route_transfer_links, P.ROUTE_TRANSFER_LINKS_SQL)]


@pytest.mark.parametrize("job,sql", SF001_CASES, ids=[c[0].__name__ for c in SF001_CASES])
def test_job_matches_sql_at_sf001(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), sql, mid_dir)


def _shoelace(ring):
    return abs(sum(ring[i][0] * ring[i + 1][1] - ring[i + 1][0] * ring[i][1]
                   for i in range(len(ring) - 1))) / 2


def test_polygon_with_hole_and_multipart(spark):
    shell = [(0.0, 0.0), (0.01, 0.0), (0.01, 0.01), (0.0, 0.01), (0.0, 0.0)]
    hole = [(0.002, 0.002), (0.004, 0.002), (0.004, 0.004), (0.002, 0.004), (0.002, 0.002)]
    other = [(1.0, 1.0), (1.01, 1.0), (1.0, 1.01), (1.0, 1.0)]
    coords = [[[{"x": x, "y": y} for x, y in shell], [{"x": x, "y": y} for x, y in hole]],
              [[{"x": x, "y": y} for x, y in other]]]
    df = spark.createDataFrame([(coords,)], "c array<array<array<struct<x:double,y:double>>>>")
    row = df.select(G.polygon_area(G.project_polygons("c")).alias("a"),
                    G.polygon_perimeter(G.project_polygons("c")).alias("p")).first()

    def proj(ring):
        return [(6378137.0 * math.radians(x),
                 6378137.0 * math.log(math.tan(math.pi / 4 + math.radians(y) / 2))) for x, y in ring]

    def length(ring):
        return sum(math.dist(ring[i], ring[i + 1]) for i in range(len(ring) - 1))

    exp_area = _shoelace(proj(shell)) - _shoelace(proj(hole)) + _shoelace(proj(other))
    exp_perim = length(proj(shell)) + length(proj(hole)) + length(proj(other))
    assert row["a"] == pytest.approx(exp_area, rel=1e-9)
    assert row["p"] == pytest.approx(exp_perim, rel=1e-9)


def test_zone_areas_are_positive_and_points_zero(spark, odd_dir):
    rows = P.zone_area_perimeter(spark, odd_dir).collect()
    assert rows
    for r in rows:
        if r["geometry_type"] == "Point":
            assert r["area_m2"] == 0.0 and r["perimeter_m"] == 0.0
        else:
            assert r["area_m2"] > 0 and r["perimeter_m"] > 0


def test_nearest_ties_and_no_targets(spark):
    pts = spark.createDataFrame([("a", 0.0, 0.0), ("b", 1000.0, 0.0)], "k string, x double, y double")
    tg = spark.createDataFrame([(5, 10.0, 0.0), (3, -10.0, 0.0), (9, 5000.0, 0.0)],
                               "id long, x double, y double")
    got = {r["k"]: (r["nearest_id"], r["distance"]) for r in S.nearest(pts, tg, "k", "id").collect()}
    assert got["a"] == (3, 10.0)
    assert got["b"] == (5, 990.0)
    empty = tg.filter("id < 0")
    none = S.nearest(pts, empty, "k", "id").collect()
    assert all(r["nearest_id"] is None for r in none) and len(none) == 2


def test_grid_counts_sum_to_located_stops(spark, mid_dir):
    grid = P.stop_density_grid(spark, mid_dir)
    located = spark.read.parquet(f"{mid_dir}/stops.parquet").dropna(subset=["latitude", "longitude"])
    assert grid.agg(F.sum("stop_count")).first()[0] == located.count()


def test_reprojection_round_trip(spark):
    df = spark.createDataFrame([(8.9, 44.4), (-122.4, 37.8)], "x double, y double")
    there = S.reproject_points(df, "EPSG:4326", "EPSG:3857")
    back = S.reproject_points(there, "EPSG:3857", "EPSG:4326").collect()
    assert [(round(r["x"], 9), round(r["y"], 9)) for r in back] == [(8.9, 44.4), (-122.4, 37.8)]
    assert S.reproject_points(df, "EPSG:3857", "EPSG:3857") is df


def star(rng, x, y, size, corners=40):
    """A closed ring of random radii around a centre."""
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(corners))
    ring = [{"x": x + size * r * math.cos(t), "y": y + size * r * math.sin(t)} for t in turns for r in [rng.uniform(0.4, 1)]]
    return ring + ring[:1]


def holds(ring, x, y):
    return sum((a["y"] > y) != (b["y"] > y) and x < (b["x"] - a["x"]) * (y - a["y"]) / (b["y"] - a["y"]) + a["x"]
               for a, b in zip(ring, ring[1:])) % 2 == 1


def test_zones_around_points_equal_testing_every_zone(spark):
    """Zones from a few metres to half the world, with holes and several parts that may overlap."""
    rng = random.Random(2)
    zones = []
    for i in range(60):
        x, y, size = rng.uniform(-1, 1), rng.uniform(-1, 1), 10 ** rng.uniform(-4, 1.9)
        parts = [[star(rng, x, y, size), star(rng, x, y, size / 5)], [star(rng, x + size, y, size)]][:rng.randrange(1, 3)]
        zones.append((i, "MultiPolygon", parts))
    zones += [(100, "Point", [[[{"x": 0.0, "y": 0.0}]]]), (101, "Polygon", None), (102, "Polygon", [])]
    vertex = lambda z: z[2][0][0][0]
    points = [(i, rng.uniform(-2, 2), rng.uniform(-2, 2)) for i in range(300)]
    points += [(1000 + i, vertex(z)["x"] * 0.999, vertex(z)["y"]) for i, z in enumerate(zones[:60])] + [(5000, None, 1.0), (5001, 0.0, 0.0)]
    got = Z.containing_zones(spark.createDataFrame(points, "id long, longitude double, latitude double"), spark.createDataFrame(
        zones, "zone_id long, geometry_type string, coordinates array<array<array<struct<x:double,y:double>>>>"))
    expected = {i: [z for z, _, parts in zones[:60] if any(holds(p[0], x, y) and not any(holds(r, x, y) for r in p[1:]) for p in parts)]
                for i, x, y in points if x is not None}
    assert {r.id: r.containing_zones for r in got.collect()} == expected
    assert sum(map(len, expected.values())) > 500
