"""Worked examples on small inline tables, and results that must not depend on partitioning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions import clock
from farebox.functions import text as X
from farebox.operators import cleaning as C
from farebox.operators import feedback as FB
from farebox.operators import ridership as R

# A leap day, a trip past midnight, a change of month, a missing delay and a route with one trip.
TRIPS = [("12", "2024-02-29", "05:50:00", "06:20:00", "dock", 30, 60, 0),
         ("12", "2024-02-29", "23:40:00", "24:15:00", "mill", 54, 60, 5),
         ("12", "2024-03-01", "07:10:00", "07:55:00", "dock", 10, 40, 12),
         ("40X", "2024-03-04", "07:00:00", "07:20:00", "gate", 90, 100, 6),
         ("40X", "2024-03-18", "07:00:00", "07:20:00", "gate", 74, 100, None),
         ("N7", "2024-03-18", "25:05:00", "25:40:00", "mill", 8, 40, 3)]
SCHEMA = ("route_id string, service_date string, departure_time string, arrival_time string, "
          "stop_id string, ridership long, capacity long, delay long")

# Rider comments made up for the tests: mixed, stacked marks, too short, all negative, without a rating.
FEEDBACK = [("Clean seats, friendly crew, but a broken door", "2024-02-29", 4, "12"),
            ("Is this line always so slow?! My connection left without me.", "2024-03-01", 2, "40X"),
            ("No opinion yet", "2024-03-01", 3, "12"),
            ("Horrible, dirty, late", "2024-03-02", 1, "12"),
            ("Ticket machine near the north gate takes coins only.", "2024-03-04", None, "40X")]


def _trips(spark, rows=TRIPS):
    return (spark.createDataFrame(rows, SCHEMA)
            .withColumn("service_date", F.col("service_date").cast("timestamp_ntz")))


def test_monthly_sums_std_and_utilization(spark):
    rows = {(r["route_id"], r["ridership_sum"]): r for r in R.ridership_patterns(_trips(spark), "monthly").collect()}
    assert {k: round(r["utilization_rate"], 6) for k, r in rows.items()} == {
        ("12", 84): 0.7, ("12", 10): 0.25, ("40X", 164): 0.82, ("N7", 8): 0.2}
    assert rows["12", 84]["ridership_std"] == pytest.approx(24 / 2 ** 0.5)
    assert rows["40X", 164]["ridership_std"] == pytest.approx(16 / 2 ** 0.5)
    assert rows["12", 10]["ridership_std"] is None


def test_on_time_share_and_top_routes(spark):
    perf = {r["route_id"]: r["on_time_percentage"] for r in
            R.performance_metrics(_trips(spark), date_col=None).collect()}
    assert perf == {"12": pytest.approx(2 / 3), "40X": 0.0, "N7": 1.0}
    top = [r["route_id"] for r in R.compare_routes(_trips(spark), "ridership", None, top_n=2)
           .orderBy(F.desc("total_ridership")).collect()]
    assert top == ["40X", "12"]


def test_median_fills_skip_missing_values(spark):
    rows = [list(r) for r in TRIPS]
    rows[0][5] = None
    rows[3][6] = None
    df = _trips(spark, [tuple(r) for r in rows])
    fills = C.fit_fill_values(df, ["ridership", "capacity"], "median")
    assert fills == {"ridership": 54.0, "capacity": 60.0}


def test_oversized_clock_numbers_are_null(spark):
    df = spark.createDataFrame([("25:10:05",), ("99999999999:00:00",), ("9223372036854775807:59:59",),
                                ("1:99999999999:0",), ("soon",)], "t string")
    got = df.select(clock.clock_hours("t").alias("h"), clock.clock_seconds("t").alias("s"),
                    clock.clock_interval("t").cast("string").alias("i")).collect()
    assert [r["h"] for r in got] == [25, None, None, 1, None]
    assert [r["s"] for r in got] == [90605, 99999999999 * 3600, None, 3600 + 99999999999 * 60, None]
    assert [r["i"] is None for r in got] == [False, True, True, True, True]


def _feedback(spark, extra=()):
    rows = FEEDBACK + list(extra)
    return spark.createDataFrame([(i,) + r for i, r in enumerate(rows)],
                                 "feedback_id long, feedback_text string, feedback_date string, "
                                 "rating long, route_id string")


def test_short_and_missing_feedback_is_dropped(spark):
    kept = FB.clean_and_filter(_feedback(spark, [("Fine.", "2024-03-05", 4, "12"),
                                                 (None, "2024-03-05", 3, "40X")]))
    assert sorted(r["feedback_id"] for r in kept.collect()) == [0, 1, 4]


def test_raw_text_measures(spark):
    out = FB.text_measures(_feedback(spark), "feedback_text").orderBy("feedback_id").collect()
    assert [r["word_count"] for r in out] == [8, 11, 3, 3, 9]
    assert [r["sentence_count"] for r in out] == [1, 3, 1, 1, 2]


def test_rating_percentages_by_route(spark):
    df = _feedback(spark).select("route_id", X.rating_class("rating").alias("sentiment"))
    got = {(r["route_id"], r["sentiment"]): r["percentage"]
           for r in FB.class_shares(df, "route_id", "sentiment", scale=100.0, value_name="percentage").collect()}
    assert [got["12", c] for c in ("positive", "neutral", "negative")] == [pytest.approx(100 / 3)] * 3
    assert [got["40X", c] for c in ("positive", "neutral", "negative")] == [0.0, 50.0, 50.0]


def test_reports_do_not_depend_on_partitioning(spark, odd_dir):
    from farebox.plans import ridership_reports as P
    raw = spark.read.parquet(f"{odd_dir}/trip_records.parquet")
    base = P.trips(spark, odd_dir, "service_date", "route_id", "ridership", "capacity")
    shuffled = raw.repartition(7).select("record_id", "service_date", "route_id", "ridership",
                                         "capacity").distinct()
    def rounded(df):
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    a = rounded(R.ridership_patterns(base, "monthly"))
    b = rounded(R.ridership_patterns(shuffled, "monthly"))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
