"""Cleaning, encoding, splitting and validation jobs over the counter feed."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import calendar
from farebox.operators import cleaning as C
from farebox.operators.ordering import ordered_split, seeded_split
from farebox.operators.quality import feed_quality, missing_key_records
from farebox.operators.records import distinct_records
from farebox.session import fresh_path, processed_path
from farebox.sources.files import read_source, save_table, table_version

NUMERIC5 = ("ridership", "capacity", "delay", "temperature", "precipitation")
_DEDUP = "(SELECT DISTINCT * FROM trip_records)"

CLEAN_COLUMNS = ["record_id", "service_date", "route_id", "stop_id", "trip_id",
                 "departure_seconds", "arrival_seconds", "ridership", "capacity", "delay",
                 "temperature", "precipitation", "is_holiday", "remote_work_percent",
                 "recorded_at", "service_year", "service_month", "service_day",
                 "service_dayofweek", "service_quarter", "service_is_weekend"]

_CLEANED: dict[tuple[str, str, str], str] = {}


def trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The counter feed with one row per record_id, projected to ``columns`` (all by default)."""
    return distinct_records(read_source(spark, data_dir, "trip_records"), columns or None)


def _clock_sql(c: str) -> str:
    pat = "'^([0-9]+):([0-9]+):([0-9]+)'"
    parts = [f"CAST(regexp_extract({c}, {pat}, {i}) AS BIGINT)" for i in (1, 2, 3)]
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]+:[0-9]+:[0-9]+') THEN "
            f"{parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} END")


CLEAN_TRIP_RECORDS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trip_records WHERE route_id IS NOT NULL AND stop_id IS NOT NULL),
m AS (SELECT median(ridership) mr, median(capacity) mc, median(delay) md FROM t),
f AS (SELECT t.*, coalesce(CAST(ridership AS DOUBLE), mr) AS r, coalesce(CAST(capacity AS DOUBLE), mc) AS c,
        coalesce(delay, md) AS d, mr, mc, md FROM t, m),
s AS (SELECT avg(r) ar, stddev_samp(r) sr, avg(c) ac, stddev_samp(c) sc, avg(d) ad, stddev_samp(d) sd FROM f)
SELECT record_id, service_date, route_id, stop_id,
  coalesce(trip_id, (SELECT trip_id FROM t WHERE trip_id IS NOT NULL GROUP BY 1
                     ORDER BY count(*) DESC, trip_id LIMIT 1)) AS trip_id,
  {_clock_sql("departure_time")} AS departure_seconds, {_clock_sql("arrival_time")} AS arrival_seconds,
  CASE WHEN sr > 0 AND abs(r - ar) / sr > 3 THEN mr ELSE r END AS ridership,
  CASE WHEN sc > 0 AND abs(c - ac) / sc > 3 THEN mc ELSE c END AS capacity,
  CASE WHEN sd > 0 AND abs(d - ad) / sd > 3 THEN md ELSE d END AS delay,
  temperature, precipitation, is_holiday, remote_work_percent, recorded_at,
  CAST(year(service_date) AS INT) AS service_year, CAST(month(service_date) AS INT) AS service_month,
  CAST(day(service_date) AS INT) AS service_day, CAST(isodow(service_date) - 1 AS INT) AS service_dayofweek,
  CAST(quarter(service_date) AS INT) AS service_quarter, isodow(service_date) >= 6 AS service_is_weekend
FROM f, s"""


def clean_trip_records(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The cleaned trip table: parsed clock times, keyed rows, filled gaps, tamed outliers, calendar.

    The result is written as Parquet, replacing earlier output at ``out_path`` or in the
    processed folder, and returned as read back, so later jobs start from the written
    table instead of re-running the fits.
    """
    records = C.parse_clock_columns(trips(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    cleaned = C.process_trips(records)
    cleaned = cleaned.select(*[F.col(c).cast("int") if c in (
        "service_year", "service_month", "service_day", "service_dayofweek", "service_quarter")
        else F.col(c) for c in CLEAN_COLUMNS])
    path = out_path or processed_path(spark, data_dir, "trip_records")
    save_table(cleaned, path, "parquet")
    records.unpersist()
    return spark.read.parquet(path)


def cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """clean_trip_records, written once per session and state of the feed and then reused."""
    key = (spark.sparkContext.applicationId, data_dir, table_version(spark, data_dir, "trip_records"))
    if key not in _CLEANED:
        path = fresh_path(spark, "processed", "trip_records")
        clean_trip_records(spark, data_dir, path)
        _CLEANED[key] = path
    return spark.read.parquet(_CLEANED[key])


IMPUTE_TRIP_MEANS_SQL = f"""
SELECT record_id, {", ".join(f"coalesce(CAST({c} AS DOUBLE), avg({c}) OVER ()) AS {c}" for c in NUMERIC5)}
FROM {_DEDUP} t"""


def impute_trip_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric trip measurements with gaps filled by the column mean (as doubles)."""
    df = trips(spark, data_dir, *NUMERIC5)
    values = C.fit_fill_values(df, NUMERIC5, "mean")
    filled = C.apply_fill(df, values)
    return filled.select("record_id", *[F.col(c).cast("double") for c in NUMERIC5])


ZSCORE_OUTLIER_FLAGS_SQL = f"""
WITH t AS (SELECT * FROM {_DEDUP} d),
s AS (SELECT avg(ridership) mr, stddev_samp(ridership) sr, avg(capacity) mc, stddev_samp(capacity) sc,
             avg(delay) md, stddev_samp(delay) sd FROM t),
f AS (SELECT record_id,
  coalesce(sr > 0 AND abs(ridership - mr) / sr > 3, false) AS r,
  coalesce(sc > 0 AND abs(capacity - mc) / sc > 3, false) AS c,
  coalesce(sd > 0 AND abs(delay - md) / sd > 3, false) AS d FROM t, s)
SELECT record_id, r OR c OR d AS is_outlier,
  list_filter(['ridership', 'capacity', 'delay'], lambda x, i: [r, c, d][i]) AS outlier_columns
FROM f"""


def zscore_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with ridership, capacity or delay more than 3 sample std from the mean."""
    df = trips(spark, data_dir, "ridership", "capacity", "delay")
    return C.zscore_flags(df, C.TRIP_NUMERIC, 3.0).select("record_id", "is_outlier", "outlier_columns")


IQR_OUTLIER_FLAGS_SQL = f"""
WITH t AS (SELECT * FROM {_DEDUP} d),
q AS (SELECT quantile_cont(ridership, 0.25) r1, quantile_cont(ridership, 0.75) r3,
             quantile_cont(delay, 0.25) d1, quantile_cont(delay, 0.75) d3 FROM t),
f AS (SELECT record_id,
  coalesce(r3 - r1 > 0 AND (ridership < r1 - 3 * (r3 - r1) OR ridership > r3 + 3 * (r3 - r1)), false) AS ridership_outlier,
  coalesce(d3 - d1 > 0 AND (delay < d1 - 3 * (d3 - d1) OR delay > d3 + 3 * (d3 - d1)), false) AS delay_outlier
  FROM t, q)
SELECT record_id, ridership_outlier, delay_outlier, ridership_outlier OR delay_outlier AS is_outlier FROM f"""


def iqr_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose ridership or delay lies beyond 3 IQRs outside the quartiles."""
    df = trips(spark, data_dir, "ridership", "delay")
    return C.iqr_flags(df, ("ridership", "delay"), 3.0).select(
        "record_id", "ridership_outlier", "delay_outlier", "is_outlier")


ONE_HOT_ROUTE_ENCODING_SQL = f"""
WITH t AS (SELECT * FROM {_DEDUP} d),
l AS (SELECT list(DISTINCT route_id ORDER BY route_id) AS levels FROM t WHERE route_id IS NOT NULL)
SELECT record_id, route_id,
  CAST(list_transform(levels, lambda x: CASE WHEN x = route_id THEN 1 ELSE 0 END) AS INT[]) AS route_onehot,
  CAST(len(levels) AS INT) AS levels_count
FROM t, l"""


def one_hot_route_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 route indicator array over the sorted route levels, per record."""
    df = trips(spark, data_dir, "route_id")
    levels = C.fit_levels(df, "route_id")
    return df.select("record_id", "route_id",
                     C.one_hot_array("route_id", levels).alias("route_onehot"),
                     F.lit(len(levels)).cast("int").alias("levels_count"))


FIRST_SEEN_ROUTE_CODES_SQL = """
WITH f AS (SELECT route_id, min((recorded_at, record_id)) AS fs FROM trip_records
           WHERE route_id IS NOT NULL GROUP BY 1)
SELECT route_id, CAST(row_number() OVER (ORDER BY fs) - 1 AS INT) AS route_code,
  fs[1] AS first_seen_at FROM f"""


def first_seen_route_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer route codes in order of first appearance (recorded_at, record_id)."""
    df = read_source(spark, data_dir, "trip_records").select("route_id", "recorded_at", "record_id")
    return C.first_seen_codes(df, "route_id")


TRIP_UTILIZATION_PREP_SQL = f"""
WITH t AS (SELECT * FROM {_DEDUP} d),
m AS (SELECT {", ".join(f"median({c}) AS m_{c}" for c in NUMERIC5)} FROM t),
f AS (SELECT record_id, service_date, {", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in NUMERIC5)},
      {", ".join(f"m_{c}" for c in NUMERIC5)} FROM t, m),
s AS (SELECT {", ".join(f"avg({c}) AS a_{c}, stddev_samp({c}) AS s_{c}" for c in NUMERIC5)} FROM f),
g AS (SELECT record_id, service_date, {", ".join(
    f"CASE WHEN s_{c} > 0 AND abs({c} - a_{c}) / s_{c} > 3 THEN m_{c} ELSE {c} END AS {c}" for c in NUMERIC5)}
      FROM f, s)
SELECT record_id, {", ".join(NUMERIC5)}, ridership / nullif(capacity, 0) AS utilization_rate,
  CAST(weekofyear(service_date) AS INT) AS service_week, CAST(quarter(service_date) AS INT) AS service_quarter
FROM g"""


def trip_utilization_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill and z > 3 replacement on five measurements, plus utilization, ISO week, quarter."""
    df = trips(spark, data_dir, "service_date", *NUMERIC5).persist(StorageLevel.MEMORY_AND_DISK)
    df = C.fill_and_tame(df, NUMERIC5, 3.0)
    return df.select("record_id", *NUMERIC5,
                     F.try_divide(F.col("ridership"), F.nullif(F.col("capacity"), F.lit(0.0)))
                     .alias("utilization_rate"),
                     calendar.iso_week("service_date").cast("int").alias("service_week"),
                     F.quarter("service_date").cast("int").alias("service_quarter"))


RECORD_TIME_FEATURES_SQL = f"""
SELECT record_id, CAST(year(recorded_at) AS INT) AS year, CAST(month(recorded_at) AS INT) AS month,
  CAST(day(recorded_at) AS INT) AS day, CAST(hour(recorded_at) AS INT) AS hour,
  CAST(minute(recorded_at) AS INT) AS minute, CAST(quarter(recorded_at) AS INT) AS quarter,
  CAST(isodow(recorded_at) - 1 AS INT) AS dayofweek, isodow(recorded_at) >= 6 AS is_weekend,
  day(recorded_at) = 1 AS is_month_start, CAST(recorded_at AS DATE) = last_day(recorded_at) AS is_month_end,
  CAST(weekofyear(recorded_at) AS INT) AS week, CAST(isoyear(recorded_at) AS INT) AS week_year
FROM {_DEDUP} t"""


def record_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and clock features of each record's arrival timestamp."""
    df = trips(spark, data_dir, "recorded_at")
    out = calendar.add_time_features(df, "recorded_at", calendar.ALL_FEATURES, prefix="")
    ints = ("year", "month", "day", "hour", "minute", "quarter", "dayofweek", "week", "week_year")
    order = ("year", "month", "day", "hour", "minute", "quarter", "dayofweek", "is_weekend",
             "is_month_start", "is_month_end", "week", "week_year")
    return out.select("record_id", *[F.col(c).cast("int") if c in ints else F.col(c)
                                     for c in order])


TIME_ORDERED_SPLIT_SQL = f"""
WITH r AS (SELECT record_id, row_number() OVER (ORDER BY service_date, record_id) - 1 AS position,
           count(*) OVER () AS n FROM {_DEDUP} t)
SELECT record_id, CASE WHEN position < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split,
  CAST(position AS BIGINT) AS position FROM r"""


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest 80% of records (by service_date, record_id) train, the rest test."""
    df = trips(spark, data_dir, "service_date")
    out = ordered_split(df, ["service_date", "record_id"], 0.8)
    return out.select("record_id", "split", "position")


def seeded_random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exactly sized random 80/20 split, a function of the seed and record_id only."""
    df = trips(spark, data_dir, "record_id")
    return seeded_split(df, "record_id", 0.2, seed).select("record_id", "split")


TRIP_FEED_VALIDATION_SQL = """
WITH r AS (SELECT service_date, record_id, count(*) AS copies, any_value(route_id) AS route_id,
             any_value(stop_id) AS stop_id, any_value(departure_time) AS departure_time,
             any_value(ridership) AS ridership, any_value(capacity) AS capacity,
             any_value(recorded_at) AS recorded_at
           FROM trip_records GROUP BY 1, 2)
SELECT service_date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS records,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
  count_if(route_id IS NULL OR stop_id IS NULL) AS missing_keys,
  count_if(departure_time IS NULL OR NOT regexp_matches(departure_time, '^[0-9]+:[0-9]+:[0-9]+')) AS bad_departure,
  count_if(ridership IS NULL) AS null_ridership, count_if(capacity = 0) AS zero_capacity,
  count_if(recorded_at > service_date + INTERVAL 48 HOUR) AS late,
  count_if(route_id <> regexp_replace(route_id, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g')) AS padded_route
FROM r GROUP BY 1"""


def trip_feed_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Daily quality report on the raw feed; records missing keys go to a quarantine table."""
    raw = read_source(spark, data_dir, "trip_records")
    path = quarantine_path or fresh_path(spark, "quarantine", "trip_records")
    save_table(missing_key_records(distinct_records(raw)), path, "parquet")
    return feed_quality(raw)


LATE_RECORD_LAG_PROFILE_SQL = f"""
SELECT service_date, count(*) AS records,
  median(epoch_us(recorded_at) - epoch_us(service_date)) / 3.6e9 AS median_lag_hours,
  max(epoch_us(recorded_at) - epoch_us(service_date)) / 3.6e9 AS max_lag_hours,
  avg(CASE WHEN (epoch_us(recorded_at) - epoch_us(service_date)) / 3.6e9 > 48 THEN 1.0 ELSE 0.0 END) AS late_share
FROM {_DEDUP} t GROUP BY 1"""


def late_record_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lag of counter records per service date: median, maximum and share over 48 hours."""
    from farebox.operators.quality import delivery_lag_profile
    return delivery_lag_profile(trips(spark, data_dir, "service_date", "recorded_at"))
