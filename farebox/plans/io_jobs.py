"""Export and load jobs: CSV and JSON round trips, GeoJSON stops, daily stop upserts.

Exports go to a fresh folder under the shared work folder unless a path is
given; loads always use the declared schema, never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources import documents, geojson
from farebox.sources.daily_table import DailyTable
from farebox.sources.files import load_table, read_source, save_table
from farebox.sources.schemas import FEEDBACK, SERVICE_ZONES, STOPS, TRIP_RECORDS
from farebox.sources.scan import file_contributions
from farebox.session import fresh_path

# CSV options that keep every value intact: no trimming of leading or trailing
# spaces, microsecond timestamps, RFC 4180 quote doubling, multi-line fields.
CSV_EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "escape": '"',
             "multiLine": "true"}


#: Rows per exported CSV file: a file whose fields may span lines is read by one task.
CSV_FILE_ROWS = 500_000

TRIPS_CSV_ROUND_TRIP_SQL = "SELECT * FROM trip_records"


def trips_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the counter feed as header CSV and load it back with the declared schema."""
    path = out_dir or fresh_path(spark, "export", "trip_records.csv")
    save_table(read_source(spark, data_dir, "trip_records"), path, "csv", maxRecordsPerFile=CSV_FILE_ROWS, **CSV_EXACT)
    return load_table(spark, path, TRIP_RECORDS, "csv", **CSV_EXACT)


FEEDBACK_JSON_ROUND_TRIP_SQL = "SELECT * FROM feedback"


def feedback_json_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export rider feedback as JSON lines and load it back with the declared schema."""
    path = out_dir or fresh_path(spark, "export", "feedback.json")
    save_table(read_source(spark, data_dir, "feedback"), path, "json")
    return load_table(spark, path, FEEDBACK, "json")


STOP_PROPERTIES = T.StructType([f for f in STOPS.fields if f.name in ("stop_id", "stop_name", "route_id",
                                                                       "zone_id")])


STOPS_GEOJSON_LOAD_SQL = """
SELECT stop_id, stop_name, route_id, zone_id, longitude, latitude FROM stops
WHERE longitude IS NOT NULL AND latitude IS NOT NULL"""


def stops_geojson_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish stops as GeoJSON feature collections and load them back as located points."""
    path = out_dir or fresh_path(spark, "export", "stops.geojson")
    stops = read_source(spark, data_dir, "stops")
    geojson.write_points(stops, path, ["stop_id", "stop_name", "route_id", "zone_id"])
    return geojson.read_points(spark, path, STOP_PROPERTIES).select(
        "stop_id", "stop_name", "route_id", "zone_id", "longitude", "latitude")


ZONES_GEOJSON_LOAD_SQL = """
WITH v AS (SELECT *, len(coordinates) AS parts,
    len(list_filter(coordinates, lambda p: p IS NOT NULL AND len(p) > 0 AND len(list_filter(p, lambda r: r IS NOT NULL AND len(r) > 0
      AND len(list_filter(r, lambda v: v.x IS NOT NULL AND v.y IS NOT NULL AND isfinite(v.x) AND isfinite(v.y))) = len(r))) = len(p))) AS good
  FROM service_zones WHERE coordinates IS NOT NULL)
SELECT zone_id, zone_name, geometry_type, coordinates FROM v
WHERE parts > 0 AND good = parts AND CASE geometry_type WHEN 'MultiPolygon' THEN TRUE WHEN 'Polygon' THEN parts = 1
  WHEN 'Point' THEN parts = 1 AND len(coordinates[1]) = 1 AND len(coordinates[1][1]) = 1 ELSE FALSE END"""


def zones_geojson_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish service zones as GeoJSON and load them back with holes and parts intact."""
    path = out_dir or fresh_path(spark, "export", "zones.geojson")
    geojson.write_shapes(read_source(spark, data_dir, "service_zones"), path, ["zone_id", "zone_name"])
    return geojson.read_shapes(spark, path, T.StructType([SERVICE_ZONES["zone_id"], SERVICE_ZONES["zone_name"]]))


def feedback_json_array_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export rider feedback as JSON arrays, the form that web tools deliver, and load it back."""
    path = out_dir or fresh_path(spark, "export", "feedback_arrays")
    documents.write_array_documents(read_source(spark, data_dir, "feedback"), path)
    return documents.read_array_documents(spark, path, FEEDBACK)


def monthly_file_contributions(spark: SparkSession, root: str,
                               pattern: str = "trips_*.parquet") -> DataFrame:
    """What each monthly counter file under ``root`` contributed (rows, records, date range)."""
    return file_contributions(spark, root, pattern, TRIP_RECORDS, "record_id", "service_date")


def daily_stop_table(spark: SparkSession, root: str) -> DailyTable:
    """The daily ridership table per stop."""
    return DailyTable(
        spark, root, "record_id long, service_date timestamp_ntz, stop_id string, ridership long, recorded_at timestamp_ntz",
        ("service_date", "stop_id"), {"records": F.count("*"), "ridership_sum": F.coalesce(F.sum("ridership"), F.lit(0)),
                                      "last_recorded_at": F.max("recorded_at")})


def merge_stop_batch(spark: SparkSession, root: str, batch: DataFrame, name: str | None = None) -> None:
    """Merge one batch of counter records into the daily stop table; rows without a stop are left out."""
    daily_stop_table(spark, root).merge(batch.where("stop_id is not null").select(
        "record_id", "service_date", "stop_id", "ridership", "recorded_at"), name)


def daily_stop_rows(spark: SparkSession, root: str) -> DataFrame:
    return daily_stop_table(spark, root).rows()
