"""Declared schemas of the transit tables.

Reading with a declared schema (never ``inferSchema``) keeps types stable
across files and avoids a pass over the data just to guess them.
"""

from pyspark.sql import types as T

TRIP_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("service_date", T.TimestampNTZType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("departure_time", T.StringType()),
    T.StructField("arrival_time", T.StringType()),
    T.StructField("ridership", T.LongType()),
    T.StructField("capacity", T.LongType()),
    T.StructField("delay", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("remote_work_percent", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

FEEDBACK = T.StructType([
    T.StructField("feedback_id", T.LongType()),
    T.StructField("feedback_text", T.StringType()),
    T.StructField("feedback_date", T.StringType()),
    T.StructField("rating", T.LongType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sentiment_label", T.StringType()),
])

STOPS = T.StructType([
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("zone_id", T.LongType()),
])

POIS = T.StructType([
    T.StructField("poi_id", T.LongType()),
    T.StructField("poi_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

VERTEX = T.StructType([T.StructField("x", T.DoubleType()),
                       T.StructField("y", T.DoubleType())])

SERVICE_ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("geometry_type", T.StringType()),
    T.StructField("coordinates",
                  T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
])

RASTERS = T.StructType([
    T.StructField("raster_id", T.LongType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("y0", T.DoubleType()),
    T.StructField("pixel_width", T.DoubleType()),
    T.StructField("pixel_height", T.DoubleType()),
    T.StructField("crs", T.StringType()),
    T.StructField("band_name", T.StringType()),
])

PIXELS = T.StructType([
    T.StructField("raster_id", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("scenario_name", T.StringType()),
    T.StructField("remote_work_percent", T.DoubleType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("is_holiday", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
])

WORD_FORMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("is_stopword", T.BooleanType()),
])

SCHEMAS = {
    "trip_records": TRIP_RECORDS,
    "feedback": FEEDBACK,
    "stops": STOPS,
    "pois": POIS,
    "service_zones": SERVICE_ZONES,
    "rasters": RASTERS,
    "pixels": PIXELS,
    "scenarios": SCENARIOS,
    "word_forms": WORD_FORMS,
}
