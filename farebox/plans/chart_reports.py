"""Chart-data jobs over the counter feed: top-route means, heatmaps, distributions, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import calendar
from farebox.functions.clock import clock_hours
from farebox.operators import charts as CH
from farebox.operators.records import distinct_records, keep_top_groups
from farebox.sources.files import read_source

MEASURES = ("ridership", "capacity", "delay", "temperature", "precipitation", "remote_work_percent")
_DEDUP = "(SELECT DISTINCT * FROM trip_records)"


def trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The counter feed with one row per record_id, projected to ``columns``."""
    return distinct_records(read_source(spark, data_dir, "trip_records"), columns or None)


def _routed(spark, data_dir, *columns):
    return trips(spark, data_dir, "route_id", *columns).filter(F.col("route_id").isNotNull())


WEEKDAY_MEAN_RIDERSHIP_TOP_ROUTES_SQL = f"""
WITH t AS (SELECT * FROM {_DEDUP} d WHERE route_id IS NOT NULL),
top AS (SELECT route_id FROM t GROUP BY 1 ORDER BY coalesce(sum(ridership), 0) DESC, route_id LIMIT 10)
SELECT route_id, CAST(isodow(service_date) - 1 AS INT) AS dayofweek, avg(ridership) AS mean_ridership,
  count(ridership) AS n,
  CASE WHEN count(ridership) >= 2 THEN stddev_samp(ridership) / sqrt(count(ridership)) END AS std_error
FROM t WHERE route_id IN (SELECT route_id FROM top) GROUP BY 1, 2"""


def weekday_mean_ridership_top_routes(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Mean ridership by day of week (Monday 0) for the busiest routes, with standard errors."""
    df = keep_top_groups(_routed(spark, data_dir, "service_date", "ridership"), "route_id", top_n, F.coalesce(F.sum("ridership"), F.lit(0)))
    out = CH.group_means(df.withColumn("dayofweek", calendar.day_of_week("service_date")),
                         ["route_id", "dayofweek"], "ridership")
    return out.select("route_id", F.col("dayofweek").cast("int"), F.col("mean").alias("mean_ridership"),
                      "n", "std_error")


ROUTE_HOUR_HEATMAP_SQL = f"""
SELECT route_id, CAST(regexp_extract(departure_time, '^([0-9]+):([0-9]+):([0-9]+)', 1) AS INT) AS hour,
  avg(ridership) AS mean_ridership, count(ridership) AS n
FROM {_DEDUP} t WHERE route_id IS NOT NULL AND regexp_matches(departure_time, '^[0-9]+:[0-9]+:[0-9]+')
GROUP BY 1, 2"""


def route_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ridership per route and scheduled departure hour, long form (observed pairs only)."""
    df = _routed(spark, data_dir, "departure_time", "ridership").withColumn(
        "hour", clock_hours("departure_time")).filter(
        F.col("hour").isNotNull())
    return (df.groupBy("route_id", "hour")
            .agg(F.avg("ridership").alias("mean_ridership"), F.count("ridership").alias("n")))


RIDERSHIP_HISTOGRAM_BY_ROUTE_SQL = f"""
WITH t AS (SELECT * FROM {_DEDUP} d WHERE route_id IS NOT NULL AND ridership IS NOT NULL),
top AS (SELECT route_id, count(*) AS total FROM t GROUP BY 1 ORDER BY total DESC, route_id LIMIT 5),
v AS (SELECT t.route_id, ridership, total FROM t JOIN top USING (route_id)),
b AS (SELECT min(ridership) AS lo, CASE WHEN max(ridership) > min(ridership)
        THEN (max(ridership) - min(ridership)) / 30.0 ELSE 1.0 END AS w FROM v),
c AS (SELECT route_id, CAST(least(floor((ridership - lo) / w), 29) AS INT) AS bin, count(*) AS n FROM v, b GROUP BY 1, 2),
g AS (SELECT route_id, total, CAST(i AS INT) AS bin FROM top, range(30) r(i))
SELECT g.route_id, g.bin, lo + g.bin * w AS bin_start, coalesce(n, 0) AS count,
  coalesce(n, 0) / (total * w) AS density
FROM g CROSS JOIN b LEFT JOIN c ON c.route_id = g.route_id AND c.bin = g.bin"""


def ridership_histogram_by_route(spark: SparkSession, data_dir: str, top_n: int = 5,
                                 bins: int = 30) -> DataFrame:
    """Ridership histograms (30 shared bins) as densities for the routes with the most values."""
    df = _routed(spark, data_dir, "ridership").filter(F.col("ridership").isNotNull())
    kept = keep_top_groups(df, "route_id", top_n)
    out = CH.histogram(kept, "route_id", "ridership", bins)
    if out is None:
        return spark.createDataFrame([], "route_id string, bin int, bin_start double, count bigint, density double")
    return out.select("route_id", "bin", "bin_start", "count", "density")


def _top_delay_routes(spark, data_dir, top_n):
    df = _routed(spark, data_dir, "delay").filter(F.col("delay").isNotNull())
    return keep_top_groups(df, "route_id", top_n)


DELAY_DENSITY_CURVES_SQL = f"""
WITH t AS (SELECT * FROM {_DEDUP} d WHERE route_id IS NOT NULL AND delay IS NOT NULL),
top AS (SELECT route_id FROM t GROUP BY 1 ORDER BY count(*) DESC, route_id LIMIT 5),
v AS (SELECT route_id, delay FROM t WHERE route_id IN (SELECT route_id FROM top)),
s AS (SELECT route_id, count(*) AS n, stddev_samp(delay) * pow(count(*), -0.2) AS h, min(delay) AS lo,
        max(delay) AS hi FROM v GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(delay) > 0),
g AS (SELECT route_id, n, h, CAST(i AS INT) AS point,
        lo - 3 * h + i * ((hi + 3 * h) - (lo - 3 * h)) / 199.0 AS x FROM s, range(200) r(i))
SELECT g.route_id, point, x, sum(exp(-pow((x - delay) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (route_id) GROUP BY g.route_id, point, x, n, h"""


def delay_density_curves(spark: SparkSession, data_dir: str, top_n: int = 5, points: int = 200) -> DataFrame:
    """Gaussian kernel density curves of delay for the routes with the most delay values."""
    return CH.kde_curves(_top_delay_routes(spark, data_dir, top_n), "route_id", "delay", points)


DELAY_ECDF_BY_ROUTE_SQL = f"""
WITH t AS (SELECT * FROM {_DEDUP} d WHERE route_id IS NOT NULL AND delay IS NOT NULL),
top AS (SELECT route_id FROM t GROUP BY 1 ORDER BY count(*) DESC, route_id LIMIT 5),
c AS (SELECT route_id, CASE WHEN delay = 0 THEN 0.0 ELSE delay END AS delay, count(*) AS count_at_value
      FROM t WHERE route_id IN (SELECT route_id FROM top) GROUP BY 1, 2)
SELECT route_id, delay, count_at_value,
  sum(count_at_value) OVER (PARTITION BY route_id ORDER BY delay) / sum(count_at_value) OVER (PARTITION BY route_id)
    AS cumulative_share
FROM c"""


def delay_ecdf_by_route(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Empirical cumulative distribution of delay for the routes with the most delay values."""
    return CH.ecdf(_top_delay_routes(spark, data_dir, top_n), "route_id", "delay").select(
        "route_id", "delay", "count_at_value", "cumulative_share")


_LONG_SQL = f"""long AS (SELECT record_id, name, v FROM (UNPIVOT (SELECT record_id,
    {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MEASURES)} FROM {_DEDUP} d)
  ON {", ".join(MEASURES)} INTO NAME name VALUE v)),
ord(name, k) AS (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(MEASURES))})"""

PEARSON_CORRELATION_MATRIX_SQL = f"""
WITH {_LONG_SQL},
p AS (SELECT a.name AS col_a, b.name AS col_b, a.v AS x, b.v AS y FROM long a JOIN long b USING (record_id))
SELECT col_a, col_b, CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
    THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS coefficient,
  count(*) AS n_pairs
FROM p GROUP BY 1, 2"""

SPEARMAN_CORRELATION_MATRIX_SQL = f"""
WITH {_LONG_SQL},
p AS (SELECT a.name AS col_a, b.name AS col_b, a.v AS x, b.v AS y FROM long a JOIN long b USING (record_id)),
r AS (SELECT col_a, col_b,
        rank() OVER (PARTITION BY col_a, col_b ORDER BY x) + (count(*) OVER (PARTITION BY col_a, col_b, x) - 1) / 2.0 AS rx,
        rank() OVER (PARTITION BY col_a, col_b ORDER BY y) + (count(*) OVER (PARTITION BY col_a, col_b, y) - 1) / 2.0 AS ry
      FROM p)
SELECT col_a, col_b, CASE WHEN count(*) >= 2 AND regr_sxx(ry, rx) > 1e-9 AND regr_syy(ry, rx) > 1e-9
    THEN greatest(-1.0, least(1.0, regr_sxy(ry, rx) / sqrt(regr_sxx(ry, rx) * regr_syy(ry, rx)))) END AS coefficient,
  count(*) AS n_pairs
FROM r GROUP BY 1, 2"""


def _measures(spark, data_dir):
    return trips(spark, data_dir, *MEASURES)


def pearson_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations among the six trip measurements (36 rows)."""
    return CH.pearson_matrix(_measures(spark, data_dir), MEASURES)


def spearman_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Spearman rank correlations (average ranks within each pair's rows)."""
    return CH.spearman_matrix(_measures(spark, data_dir), MEASURES)


def kendall_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Kendall tau-b correlations among the six trip measurements."""
    return CH.kendall_matrix(_measures(spark, data_dir), MEASURES)


RIDERSHIP_CAPACITY_REGRESSION_LINE_SQL = f"""
WITH t AS (SELECT * FROM {_DEDUP} d WHERE route_id IS NOT NULL),
top AS (SELECT route_id FROM t GROUP BY 1 ORDER BY count(*) DESC, route_id LIMIT 10),
v AS (SELECT CAST(ridership AS DOUBLE) y, CAST(capacity AS DOUBLE) x FROM t
      WHERE route_id IN (SELECT route_id FROM top) AND ridership IS NOT NULL AND capacity IS NOT NULL)
SELECT CASE WHEN regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
  CASE WHEN regr_sxx(y, x) > 0 THEN regr_avgy(y, x) - regr_sxy(y, x) / regr_sxx(y, x) * regr_avgx(y, x) END
    AS intercept,
  CAST(regr_count(y, x) AS BIGINT) AS n FROM v"""


def ridership_capacity_regression_line(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Least-squares line of ridership on capacity over the routes with the most records."""
    kept = keep_top_groups(_routed(spark, data_dir, "ridership", "capacity"), "route_id", top_n)
    return CH.regression_line(kept, "ridership", "capacity")
