"""Data-quality report on the raw counter feed.

Two aggregation levels in one plan: copies are counted per record, then the
per-record rows are summed per service date.  Both levels aggregate
partially before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.clock import is_clock_time

WHITESPACE_EDGES = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def is_late(recorded_col: str = "recorded_at", date_col: str = "service_date",
            hours: int = 48) -> Column:
    """recorded_at more than ``hours`` after the service date."""
    return F.col(recorded_col) > F.col(date_col) + F.make_dt_interval(F.lit(0), F.lit(hours))


def feed_quality(raw: DataFrame, key: str = "record_id", date_col: str = "service_date") -> DataFrame:
    """Per service date: rows, distinct records, copies and counts of defective records."""
    # Copies are identical, so grouping by every column the report reads keeps one row per
    # record and counts its copies in a hash aggregate.
    per_record = (raw.groupBy(date_col, key, "route_id", "stop_id", "departure_time", "ridership",
                              "capacity", "recorded_at")
                  .agg(F.count(F.lit(1)).alias("_copies")))
    route = F.col("route_id")
    return (per_record.groupBy(date_col).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(route.isNull() | F.col("stop_id").isNull()).alias("missing_keys"),
        F.count_if(~is_clock_time("departure_time")).alias("bad_departure"),
        F.count_if(F.col("ridership").isNull()).alias("null_ridership"),
        F.count_if(F.col("capacity") == 0).alias("zero_capacity"),
        F.count_if(is_late("recorded_at", date_col)).alias("late"),
        F.count_if(route != F.regexp_replace(route, WHITESPACE_EDGES, "")).alias("padded_route"))
        .withColumn("repeated_rows", F.col("rows") - F.col("records"))
        .select(date_col, "rows", "records", "repeated_rows", "missing_keys", "bad_departure",
                "null_ridership", "zero_capacity", "late", "padded_route"))


def missing_key_records(records: DataFrame, keys=("route_id", "stop_id")) -> DataFrame:
    """Records lacking any key column, for a quarantine table."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return records.filter(cond)


def delivery_lag_profile(records: DataFrame, date_col: str = "service_date",
                         recorded_col: str = "recorded_at", late_hours: int = 48) -> DataFrame:
    """Per service date: records, exact median and maximum delivery lag in hours, and the late share.

    The lag is recorded_at minus the service date; the profile sizes
    reprocessing windows and streaming state for late records.
    """
    lag = F.timestamp_diff("MICROSECOND", F.col(date_col), F.col(recorded_col)) / F.lit(3.6e9)
    return (records.withColumn("_lag", lag)
            .groupBy(date_col)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.median("_lag").cast("double").alias("median_lag_hours"),
                 F.max("_lag").alias("max_lag_hours"),
                 F.avg((F.col("_lag") > late_hours).cast("double")).alias("late_share")))
