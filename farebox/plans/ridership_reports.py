"""Ridership, capacity and punctuality report jobs over the counter feed.

Every job reads ``trip_records`` from ``data_dir`` with its declared schema,
counts each record once and runs one operator from
``farebox.operators.ridership``.  The ``*_SQL`` constants state the same
results in plain SQL over a ``trip_records`` view; the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import ridership as R
from farebox.operators.records import distinct_records
from farebox.sources.files import read_source

_DEDUP = "(SELECT DISTINCT * FROM trip_records)"

_STATS_SQL = """CAST(coalesce(sum(ridership), 0) AS BIGINT) AS ridership_sum,
  avg(ridership) AS ridership_mean,
  CAST(median(ridership) AS DOUBLE) AS ridership_median,
  stddev_samp(ridership) AS ridership_std,
  count(ridership) AS ridership_count"""

_CAP_SQL = """CAST(coalesce(sum(capacity), 0) AS BIGINT) AS capacity_sum,
  CAST(coalesce(sum(ridership), 0) AS DOUBLE) / nullif(coalesce(sum(capacity), 0), 0) AS utilization_rate"""


_STAT_COLS = ["ridership_sum", "ridership_mean", "ridership_median", "ridership_std",
              "ridership_count"]
_RIDE = ("service_date", "route_id", "ridership", "capacity")


def trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The counter feed with one row per record_id, projected to ``columns``."""
    return distinct_records(read_source(spark, data_dir, "trip_records"), columns or None)


MONTHLY_ROUTE_UTILIZATION_SQL = f"""
SELECT CAST(year(service_date) AS INT) AS year, CAST(month(service_date) AS INT) AS month, route_id,
  {_STATS_SQL}, {_CAP_SQL}
FROM {_DEDUP} t WHERE route_id IS NOT NULL GROUP BY 1, 2, 3"""


def monthly_route_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which routes fill their capacity each month.

    Ridership statistics, capacity total and utilization per calendar month
    and route (route ids exactly as recorded).
    """
    out = R.ridership_patterns(trips(spark, data_dir, *_RIDE), "monthly")
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "route_id",
                      *_STAT_COLS, "capacity_sum", "utilization_rate")



DAILY_ROUTE_RIDERSHIP_SQL = f"""
SELECT service_date, route_id, {_STATS_SQL}, {_CAP_SQL}
FROM {_DEDUP} t WHERE route_id IS NOT NULL GROUP BY 1, 2"""


def daily_route_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ridership per route with capacity use."""
    out = R.ridership_patterns(trips(spark, data_dir, *_RIDE), "daily")
    return out.select("service_date", "route_id", *_STAT_COLS, "capacity_sum", "utilization_rate")


WEEKLY_ROUTE_RIDERSHIP_SQL = f"""
SELECT CAST(isoyear(service_date) AS INT) AS iso_year, CAST(weekofyear(service_date) AS INT) AS iso_week,
  route_id, {_STATS_SQL}, {_CAP_SQL}
FROM {_DEDUP} t WHERE route_id IS NOT NULL GROUP BY 1, 2, 3"""


def weekly_route_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly ridership per route on ISO-8601 weeks."""
    out = R.ridership_patterns(trips(spark, data_dir, *_RIDE), "weekly")
    return out.select(F.col("iso_year").cast("int"), F.col("iso_week").cast("int"), "route_id",
                      *_STAT_COLS, "capacity_sum", "utilization_rate")


RIDERSHIP_BY_DEPARTURE_HOUR_SQL = f"""
SELECT CAST(regexp_extract(departure_time, '^([0-9]+):([0-9]+):([0-9]+)', 1) AS INT) AS hour, route_id,
  {_STATS_SQL}, {_CAP_SQL}
FROM {_DEDUP} t
WHERE route_id IS NOT NULL AND regexp_matches(departure_time, '^[0-9]+:[0-9]+:[0-9]+')
GROUP BY 1, 2"""


def ridership_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pattern per route by scheduled departure hour (hours may pass 23)."""
    rows = trips(spark, data_dir, "departure_time", "route_id", "ridership", "capacity")
    out = R.ridership_patterns(rows, "hourly")
    return out.select("hour", "route_id", *_STAT_COLS, "capacity_sum", "utilization_rate")


SINGLE_ROUTE_MONTHLY_RIDERSHIP_SQL = f"""
SELECT CAST(year(service_date) AS INT) AS year, CAST(month(service_date) AS INT) AS month,
  {_STATS_SQL}, {_CAP_SQL}
FROM {_DEDUP} t
WHERE route_id = 'R001' AND service_date >= TIMESTAMP '2024-03-01' AND service_date <= TIMESTAMP '2024-06-30'
GROUP BY 1, 2"""


def single_route_monthly_ridership(spark: SparkSession, data_dir: str, route: str = "R001",
                                   start: str = "2024-03-01", end: str = "2024-06-30") -> DataFrame:
    """Monthly ridership of one route over a date window; the route key is dropped."""
    out = R.ridership_patterns(trips(spark, data_dir, *_RIDE), "monthly", route_filter=route,
                               start_date=start, end_date=end)
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"),
                      *_STAT_COLS, "capacity_sum", "utilization_rate")


DAILY_ROUTE_SUMMARY_SQL = f"""
SELECT service_date, route_id,
  CAST(coalesce(sum(ridership), 0) AS BIGINT) AS ridership_sum, avg(ridership) AS ridership_mean,
  CAST(median(ridership) AS DOUBLE) AS ridership_median, count(ridership) AS ridership_count,
  CAST(coalesce(sum(capacity), 0) AS BIGINT) AS capacity_sum, avg(capacity) AS capacity_mean,
  CAST(coalesce(sum(ridership), 0) AS DOUBLE) / nullif(coalesce(sum(capacity), 0), 0) AS utilization_rate
FROM {_DEDUP} t WHERE route_id IS NOT NULL GROUP BY 1, 2"""


def daily_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals and averages per route with capacity total, average and utilization."""
    return R.daily_summary(trips(spark, data_dir, *_RIDE)).select(
        "service_date", "route_id", "ridership_sum", "ridership_mean", "ridership_median",
        "ridership_count", "capacity_sum", "capacity_mean", "utilization_rate")


ROUTE_PUNCTUALITY_SQL = f"""
SELECT route_id, service_date, avg(delay) AS delay_mean, median(delay) AS delay_median,
  stddev_samp(delay) AS delay_std, min(delay) AS delay_min, max(delay) AS delay_max,
  count(delay) AS delay_count,
  avg(CASE WHEN delay <= 5 THEN 1.0 ELSE 0.0 END) AS on_time_percentage
FROM {_DEDUP} t WHERE route_id IS NOT NULL GROUP BY 1, 2"""


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay statistics and on-time share (delay <= 5 min; null is late) per route and day."""
    return R.performance_metrics(trips(spark, data_dir, "route_id", "service_date", "delay")).select(
        "route_id", "service_date", "delay_mean", "delay_median", "delay_std", "delay_min",
        "delay_max", "delay_count", "on_time_percentage")


ROUTE_MONTHLY_DELAY_COMPARISON_SQL = f"""
SELECT *, sum(delay_sum) OVER (PARTITION BY route_id) AS total_delay FROM (
SELECT route_id, CAST(year(service_date) AS INT) AS year, CAST(month(service_date) AS INT) AS month,
  coalesce(sum(delay), 0) AS delay_sum, avg(delay) AS delay_mean, median(delay) AS delay_median,
  stddev_samp(delay) AS delay_std, count(delay) AS delay_count
FROM {_DEDUP} t WHERE route_id IS NOT NULL GROUP BY 1, 2, 3)"""


def route_monthly_delay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay per route and month, each row carrying the route's total delay."""
    out = R.compare_routes(trips(spark, data_dir, "route_id", "service_date", "delay"), "delay", "month")
    return out.select("route_id", F.col("year").cast("int"), F.col("month").cast("int"),
                      F.col("delay_sum").cast("double"), "delay_mean", "delay_median",
                      "delay_std", "delay_count", F.col("total_delay").cast("double"))


TOP_ROUTES_BY_RIDERSHIP_SQL = f"""
SELECT route_id, CAST(coalesce(sum(ridership), 0) AS BIGINT) AS total_ridership,
  avg(ridership) AS ridership_mean, CAST(median(ridership) AS DOUBLE) AS ridership_median,
  stddev_samp(ridership) AS ridership_std, count(ridership) AS ridership_count
FROM {_DEDUP} t WHERE route_id IS NOT NULL GROUP BY 1
ORDER BY total_ridership DESC, route_id LIMIT 5"""


def top_routes_by_ridership(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """The busiest routes by total ridership with their statistics."""
    out = R.compare_routes(trips(spark, data_dir, "route_id", "ridership"), "ridership", None, top_n=top_n)
    return out.select("route_id", "total_ridership", "ridership_mean", "ridership_median",
                      "ridership_std", "ridership_count")


TOP_STOPS_BY_RIDERSHIP_SQL = f"""
SELECT route_id, stop_id, {_STATS_SQL}
FROM {_DEDUP} t WHERE route_id IS NOT NULL AND stop_id IS NOT NULL GROUP BY 1, 2
ORDER BY ridership_sum DESC, route_id, stop_id LIMIT 20"""


def top_stops_by_ridership(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The busiest stop-route pairs by total ridership."""
    rows = trips(spark, data_dir, "route_id", "stop_id", "ridership")
    out = R.stop_performance(rows, "ridership", top_n=top_n)
    return out.select("route_id", "stop_id", *_STAT_COLS)


RIDERSHIP_TREND_SERIES_SQL = f"""
WITH t AS (SELECT *, printf('%04d-W%02d', isoyear(service_date), weekofyear(service_date)) AS period_label
           FROM {_DEDUP} d),
top AS (SELECT route_id FROM t WHERE route_id IS NOT NULL GROUP BY 1
        ORDER BY coalesce(sum(ridership), 0) DESC, route_id LIMIT 10)
SELECT period_label, route_id, CAST(coalesce(sum(ridership), 0) AS BIGINT) AS ridership_sum,
  avg(ridership) AS ridership_mean, count(ridership) AS ridership_count
FROM t WHERE route_id IN (SELECT route_id FROM top) GROUP BY 1, 2
UNION ALL
SELECT period_label, CAST(NULL AS VARCHAR), CAST(coalesce(sum(ridership), 0) AS BIGINT),
  avg(ridership), count(ridership)
FROM t GROUP BY 1"""


def ridership_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly series ('YYYY-Www') for the ten busiest routes plus the network total (route null)."""
    return R.trend_series(trips(spark, data_dir, "service_date", "route_id", "ridership"), 10)


MULTI_PERIOD_RIDERSHIP_TRENDS_SQL = f"""
WITH d AS (SELECT * FROM {_DEDUP} d),
top AS (SELECT route_id FROM d WHERE route_id IS NOT NULL GROUP BY 1
        ORDER BY coalesce(sum(ridership), 0) DESC, route_id LIMIT 10),
t AS (SELECT 'daily' AS period, strftime(service_date, '%Y-%m-%d') AS period_label, route_id, ridership FROM d
      UNION ALL SELECT 'weekly', printf('%04d-W%02d', isoyear(service_date), weekofyear(service_date)), route_id, ridership FROM d
      UNION ALL SELECT 'monthly', strftime(service_date, '%Y-%m'), route_id, ridership FROM d)
SELECT period, period_label, route_id, CAST(coalesce(sum(ridership), 0) AS BIGINT) AS ridership_sum,
  avg(ridership) AS ridership_mean, count(ridership) AS ridership_count
FROM t WHERE route_id IN (SELECT route_id FROM top) GROUP BY 1, 2, 3
UNION ALL
SELECT period, period_label, CAST(NULL AS VARCHAR), CAST(coalesce(sum(ridership), 0) AS BIGINT), avg(ridership), count(ridership)
FROM t GROUP BY 1, 2"""


def multi_period_ridership_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly series for the ten busiest routes and the network (route null), in one table."""
    return R.period_trends(trips(spark, data_dir, "service_date", "route_id", "ridership"), 10)


ROUTE_DELAY_BOXES_SQL = f"""
WITH v AS (SELECT route_id, delay FROM {_DEDUP} d WHERE route_id IS NOT NULL AND delay IS NOT NULL),
q AS (SELECT route_id, quantile_cont(delay, 0.25) AS q1, quantile_cont(delay, 0.5) AS median,
        quantile_cont(delay, 0.75) AS q3, count(*) AS n FROM v GROUP BY 1
      ORDER BY median DESC, route_id LIMIT 15)
SELECT q.route_id, q1, median, q3,
  min(CASE WHEN delay >= q1 - 1.5 * (q3 - q1) THEN delay END) AS whisker_low,
  max(CASE WHEN delay <= q3 + 1.5 * (q3 - q1) THEN delay END) AS whisker_high,
  count(CASE WHEN delay < q1 - 1.5 * (q3 - q1) OR delay > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outlier_count,
  n
FROM q JOIN v USING (route_id) GROUP BY q.route_id, q1, median, q3, n"""


def route_delay_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of delay for the fifteen routes with the highest median delay."""
    return R.route_box_stats(trips(spark, data_dir, "route_id", "delay"), "delay", 15)


REMOTE_WORK_BRACKETS_SQL = f"""
WITH b(bracket, bracket_order, lo, hi) AS (VALUES ('0-10%', 0, 0, 10), ('10-20%', 1, 10, 20),
  ('20-30%', 2, 20, 30), ('30-40%', 3, 30, 40), ('40-50%', 4, 40, 50), ('50-60%', 5, 50, 60),
  ('60-70%', 6, 60, 70), ('70-100%', 7, 70, 100))
SELECT bracket, CAST(bracket_order AS INT) AS bracket_order, avg(ridership) AS ridership_mean,
  CAST(median(ridership) AS DOUBLE) AS ridership_median, stddev_samp(ridership) AS ridership_std,
  count(ridership) AS ridership_count
FROM b LEFT JOIN {_DEDUP} t ON t.remote_work_percent > b.lo AND t.remote_work_percent <= b.hi
GROUP BY 1, 2"""


def remote_work_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridership statistics per right-closed remote-work bracket, empty ones kept."""
    return R.remote_work_impact(trips(spark, data_dir, "remote_work_percent", "ridership"))


WEEKDAY_WEEKEND_REMOTE_BRACKETS_SQL = f"""
WITH b(bracket, lo, hi) AS (VALUES ('0-20%', 0, 20), ('20-40%', 20, 40), ('40-60%', 40, 60),
  ('60-80%', 60, 80), ('80-100%', 80, 100)),
d(day_type) AS (VALUES ('Weekday'), ('Weekend')),
t AS (SELECT *, CASE WHEN isodow(service_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type
      FROM {_DEDUP} x)
SELECT b.bracket, d.day_type, avg(t.ridership) AS ridership_mean, count(t.ridership) AS ridership_count
FROM b CROSS JOIN d LEFT JOIN t ON t.remote_work_percent > b.lo AND t.remote_work_percent <= b.hi
  AND t.day_type = d.day_type
GROUP BY 1, 2"""


def weekday_weekend_remote_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ridership per 20-point remote-work bracket for weekdays and weekends."""
    rows = trips(spark, data_dir, "remote_work_percent", "service_date", "ridership")
    return R.weekday_weekend_impact(rows)


def approx_route_ridership_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of ridership per route and month from a bounded sketch."""
    out = R.approx_quantiles(trips(spark, data_dir, "route_id", "service_date", "ridership"))
    return out.select("route_id", F.col("year").cast("int"), F.col("month").cast("int"), "n",
                      F.col("p50").cast("bigint"), F.col("p90").cast("bigint"),
                      F.col("p99").cast("bigint"))


def approx_distinct_trips_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trips and stops per route and month; exact record count."""
    rows = trips(spark, data_dir, "route_id", "service_date", "trip_id", "stop_id")
    out = R.approx_distinct_per_route(rows)
    return out.select("route_id", F.col("year").cast("int"), F.col("month").cast("int"),
                      "trips", "stops", "records")


ROUTE_CAPACITY_PRESSURE_SQL = f"""
SELECT route_id, CAST(regexp_extract(departure_time, '^([0-9]+):([0-9]+):([0-9]+)', 1) AS INT) AS hour,
  count(*) AS departures, count_if(ridership > capacity) AS over_capacity,
  count_if(ridership > capacity) / count(*) AS over_capacity_share,
  avg(CAST(ridership AS DOUBLE) / capacity) AS mean_load_factor
FROM {_DEDUP} t
WHERE route_id IS NOT NULL AND regexp_matches(departure_time, '^[0-9]+:[0-9]+:[0-9]+')
  AND ridership IS NOT NULL AND capacity > 0
GROUP BY 1, 2"""


def route_capacity_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crowding per route and departure hour: share of departures over capacity and mean load."""
    rows = trips(spark, data_dir, "route_id", "departure_time", "ridership", "capacity")
    return R.capacity_pressure(rows)
