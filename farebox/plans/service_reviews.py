"""Reviews that put rider sentiment next to the service: per stop and per route and month.

Each side is summed by its own key before the sides are joined, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import spatial as S
from farebox.operators.records import distinct_records
from farebox.plans import feedback_reports as FR
from farebox.plans import geo_reports as GR
from farebox.sources.files import read_source

_SCORED = f"WITH {FR._KEPT_SQL}, {FR._SCORED_SQL}"


def _sentiment(rows: DataFrame, *keys: str) -> DataFrame:
    """comments, mean_compound and the shares of positive and negative comments per key."""
    share = lambda label: F.avg((F.col("sentiment") == label).cast("double"))
    return rows.dropna(subset=list(keys)).groupBy(*keys).agg(
        F.count("*").alias("comments"), F.avg("sentiment_compound").alias("mean_compound"),
        share("positive").alias("positive_ratio"), share("negative").alias("negative_ratio"))


STOP_FEEDBACK_SENTIMENT_SQL = f"""
{_SCORED},
c AS (SELECT f.stop_id, count(*) AS comments, avg(sentiment_compound) AS mean_compound,
        avg(CAST(sentiment = 'positive' AS INT)) AS positive_ratio, avg(CAST(sentiment = 'negative' AS INT)) AS negative_ratio
      FROM labelled JOIN feedback f USING (feedback_id) GROUP BY 1),
a AS ({GR.POI_ACCESS_WITHIN_RADIUS_SQL})
SELECT s.stop_id, s.stop_name, coalesce(comments, 0) AS comments, mean_compound, positive_ratio, negative_ratio, poi_count
FROM stops s LEFT JOIN c USING (stop_id) LEFT JOIN a USING (stop_id)"""


def stop_feedback_sentiment(spark: SparkSession, data_dir: str, radius: float = GR.WALK_RADIUS_M) -> DataFrame:
    """Rider sentiment about each stop, and the places within walking distance of it."""
    stops = read_source(spark, data_dir, "stops").select("stop_id", "stop_name", "longitude", "latitude")
    places = S.count_within(S.located(stops), S.located(read_source(spark, data_dir, "pois")), radius, "stop_id")
    return stops.join(_sentiment(FR.scored(spark, data_dir), "stop_id"), "stop_id", "left").join(places, "stop_id", "left").select(
        "stop_id", "stop_name", F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        "mean_compound", "positive_ratio", "negative_ratio", "poi_count")


ROUTE_SERVICE_SCORECARD_SQL = f"""
{_SCORED},
t AS (SELECT route_id, date_trunc('month', service_date) AS month, count(*) AS records,
        CAST(coalesce(sum(ridership), 0) AS BIGINT) AS ridership_sum,
        coalesce(sum(ridership), 0) / nullif(CAST(sum(capacity) AS DOUBLE), 0) AS utilization_rate, avg(delay) AS delay_mean,
        avg(CASE WHEN delay <= 5 THEN 1.0 ELSE 0.0 END) AS on_time_share
      FROM (SELECT DISTINCT * FROM trip_records) d WHERE route_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT route_id, date_trunc('month', feedback_ts) AS month, count(*) AS comments, avg(sentiment_compound) AS mean_compound,
        avg(CAST(sentiment = 'positive' AS INT)) AS positive_ratio
      FROM labelled WHERE route_id IS NOT NULL AND feedback_ts IS NOT NULL GROUP BY 1, 2)
SELECT route_id, month, coalesce(records, 0) AS records, coalesce(ridership_sum, 0) AS ridership_sum, utilization_rate,
  delay_mean, on_time_share, coalesce(comments, 0) AS comments, mean_compound, positive_ratio
FROM t FULL JOIN c USING (route_id, month)"""


def route_service_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridership, crowding and punctuality of each route and month beside its riders' sentiment."""
    month = lambda date: F.date_trunc("month", date).cast("timestamp_ntz")
    trips = distinct_records(read_source(spark, data_dir, "trip_records"),
                             ["service_date", "route_id", "ridership", "capacity", "delay"]).where("route_id is not null")
    service = trips.groupBy("route_id", month("service_date").alias("month")).agg(
        F.count("*").alias("records"), F.coalesce(F.sum("ridership"), F.lit(0)).alias("ridership_sum"),
        F.sum("capacity").cast("double").alias("_capacity"), F.avg("delay").alias("delay_mean"),
        F.avg(F.coalesce(F.col("delay") <= 5, F.lit(False)).cast("double")).alias("on_time_share"))
    reviews = _sentiment(FR.scored(spark, data_dir).withColumn("month", month("feedback_ts")), "route_id", "month")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return service.join(reviews, ["route_id", "month"], "full_outer").select(
        "route_id", "month", number("records"), number("ridership_sum"),
        F.try_divide("ridership_sum", "_capacity").alias("utilization_rate"), "delay_mean", "on_time_share",
        number("comments"), "mean_compound", "positive_ratio")
