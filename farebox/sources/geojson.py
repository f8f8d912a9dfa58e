"""GeoJSON feature collections, written and read in parallel.

Each part file is one valid FeatureCollection of bounded size.  Geometries of any kind share one
column: their coordinates are read as JSON text first and then parsed by the depth of nesting that
their type has, into parts, rings and vertices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.documents import RECORDS, write_documents

COORDINATES = "array<array<array<struct<x:double,y:double>>>>"
#: Levels of lists around a position.
DEPTH = {"Point": 0, "Polygon": 2, "MultiPolygon": 3}


def feature_schema(properties: T.StructType) -> T.StructType:
    """Feature collections whose coordinates stay JSON text."""
    geometry = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])
    feature = T.StructType([T.StructField("type", T.StringType()), T.StructField("geometry", geometry),
                            T.StructField("properties", properties)])
    return T.StructType([T.StructField("type", T.StringType()), T.StructField("features", T.ArrayType(feature))])


def _write(df: DataFrame, path: str, properties, kind: Column, coordinates: Column, size: int) -> str:
    """Write features whose ``coordinates`` are JSON text; null coordinates give a null geometry."""
    geometry = F.concat(F.lit('{"type":"'), kind, F.lit('","coordinates":'), coordinates, F.lit("}"))
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), F.coalesce(geometry, F.lit("null")), F.lit(',"properties":'),
                       F.to_json(F.struct(*properties), {"ignoreNullFields": "false"}), F.lit("}"))
    return write_documents(df.select(feature), path, '{"type":"FeatureCollection","features":[', "]}", size)


def _features(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    documents = spark.read.schema(feature_schema(properties)).json(path, multiLine=True)
    return documents.select(F.explode("features").alias("f")).select(
        "f.properties.*", F.col("f.geometry.type").alias("_type"), F.col("f.geometry.coordinates").alias("_at"))


def write_points(df: DataFrame, path: str, properties, lon: str = "longitude", lat: str = "latitude", size: int = RECORDS) -> str:
    """Write points as feature collections; the geometry is null when a coordinate is."""
    both = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    return _write(df, path, properties, F.lit("Point"), F.when(both, F.to_json(F.array(lon, lat))), size)


def read_points(spark: SparkSession, path: str, properties: T.StructType, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Features with a Point geometry as rows of their properties plus longitude and latitude."""
    points = _features(spark, path, properties).withColumn("_at", F.when(F.col("_type") == "Point", F.from_json("_at", "array<double>")))
    return points.where(F.size("_at") >= 2).select(*properties.names, F.col("_at")[0].alias(lon), F.col("_at")[1].alias(lat))


def fits(kind: Column, coordinates: Column) -> Column:
    """Whether parts, rings and vertices can be written as a geometry of this type."""
    number = lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
    filled = lambda items, good: items.isNotNull() & (F.size(items) > 0) & F.forall(items, lambda item: F.coalesce(good(item), F.lit(False)))
    whole = filled(coordinates, lambda part: filled(part, lambda ring: filled(ring, lambda v: number(v["x"]) & number(v["y"]))))
    one = F.size(coordinates) == 1
    single = one & (F.size(F.get(coordinates, F.lit(0))) == 1) & (F.size(F.get(F.get(coordinates, F.lit(0)), F.lit(0))) == 1)
    return F.coalesce(whole & F.when(kind == "Point", single).when(kind == "Polygon", one).when(kind == "MultiPolygon", True), F.lit(False))


def write_shapes(df: DataFrame, path: str, properties, kind: str = "geometry_type", coordinates: str = "coordinates",
                 size: int = RECORDS) -> str:
    """Write points, polygons and multi-part polygons; the geometry is null where coordinates don't fit the type."""
    positions = F.transform(coordinates, lambda part: F.transform(part, lambda ring: F.transform(ring, lambda v: F.array(v["x"], v["y"]))))
    first = lambda items: F.get(items, F.lit(0))
    text = F.when(F.col(kind) == "Point", F.to_json(first(first(first(positions))))).when(
        F.col(kind) == "Polygon", F.to_json(first(positions))).otherwise(F.to_json(positions))
    return _write(df, path, properties, F.col(kind), F.when(fits(F.col(kind), F.col(coordinates)), text), size)


def read_shapes(spark: SparkSession, path: str, properties: T.StructType, kind: str = "geometry_type",
                coordinates: str = "coordinates") -> DataFrame:
    """Features with a point or polygon geometry; coordinates are parts, rings and vertices whatever the type."""
    text = F.col("_at")
    for name, depth in DEPTH.items():  # lists of one bring every type to the same depth
        missing = DEPTH["MultiPolygon"] - depth
        text = F.when(F.col("_type") == name, F.concat(F.lit("[" * missing), F.col("_at"), F.lit("]" * missing))).otherwise(text)
    positions = F.from_json(text, "array<array<array<array<double>>>>")
    vertex = lambda p: F.struct(F.get(p, F.lit(0)).alias("x"), F.get(p, F.lit(1)).alias("y"))
    shapes = F.transform(positions, lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))
    return _features(spark, path, properties).where(F.col("_type").isin(*DEPTH) & F.col("_at").isNotNull()).select(
        *properties.names, F.col("_type").alias(kind), shapes.cast(COORDINATES).alias(coordinates))
