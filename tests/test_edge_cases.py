"""Edge cases of the column expressions and small operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions import calendar, text as X
from farebox.functions.clock import clock_hours, clock_seconds, is_clock_time
from farebox.operators import feedback as FB
from farebox.operators import ridership as R


def test_clock_times(spark):
    df = spark.createDataFrame([("25:10:00",), ("8:5:0",), ("08:00",), (None,), ("13:44:0",), ("x1:00:00",)],
                               "t string")
    rows = df.select(clock_seconds("t").alias("s"), clock_hours("t").alias("h"),
                     is_clock_time("t").alias("ok")).collect()
    assert [r["s"] for r in rows] == [25 * 3600 + 600, 8 * 3600 + 300, None, None, 13 * 3600 + 44 * 60, None]
    assert [r["h"] for r in rows] == [25, 8, None, None, 13, None]
    assert [r["ok"] for r in rows] == [True, True, False, False, True, False]


def test_iso_week_at_new_year_and_weekday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30),), (dt.datetime(2023, 1, 1),)], "d timestamp_ntz")
    rows = df.select(calendar.iso_week("d").alias("w"), calendar.iso_year("d").alias("y"),
                     calendar.day_of_week("d").alias("dow"), calendar.iso_week_label("d").alias("l")).collect()
    assert (rows[0]["w"], rows[0]["y"], rows[0]["l"]) == (1, 2025, "2025-W01")
    assert (rows[1]["w"], rows[1]["y"], rows[1]["dow"]) == (52, 2022, 6)


def test_bracket_edges(spark):
    df = spark.createDataFrame([(0.0, 1), (10.0, 2), (10.5, 3), (70.0, 4), (100.0, 5), (None, 6)],
                               "remote_work_percent double, ridership long")
    rows = {r["bracket"]: r for r in R.remote_work_impact(df).collect()}
    assert len(rows) == 8
    assert rows["0-10%"]["ridership_count"] == 1 and rows["0-10%"]["ridership_mean"] == 2.0
    assert rows["10-20%"]["ridership_count"] == 1
    assert rows["60-70%"]["ridership_count"] == 1 and rows["70-100%"]["ridership_count"] == 1
    assert rows["30-40%"]["ridership_count"] == 0 and rows["30-40%"]["ridership_mean"] is None


def test_sentiment_threshold_and_negation(spark):
    # Invented comments for the test: 1 positive word in 20 tokens is exactly 0.05.
    twenty = " ".join(["good"] + [f"word{i:02d}" for i in range(19)])
    df = spark.createDataFrame([(1, twenty), (2, "the bus was not crowded today"), (3, "")],
                               "feedback_id long, t string")
    out = {r["feedback_id"]: r for r in
           FB.score_sentiment(df.withColumn("clean_text", X.clean_text("t"))).collect()}
    assert out[1]["sentiment_compound"] == pytest.approx(0.05) and out[1]["sentiment"] == "neutral"
    assert out[2]["sentiment"] == "negative"
    assert (out[3]["sentiment_positive"], out[3]["sentiment_neutral"], out[3]["sentiment"]) == (0.0, 1.0, "neutral")


def test_one_row_groups_and_null_statistics(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), "R1", 5, 0), (dt.datetime(2024, 1, 1), "R2", None, None)],
                               "service_date timestamp_ntz, route_id string, ridership long, capacity long")
    rows = {r["route_id"]: r for r in R.ridership_patterns(df, "daily").collect()}
    assert rows["R1"]["ridership_std"] is None and rows["R1"]["utilization_rate"] is None
    assert rows["R2"]["ridership_sum"] == 0 and rows["R2"]["ridership_count"] == 0


def test_unicode_whitespace_word_counts(spark):
    df = spark.createDataFrame([("a b\tc\nd  e",)], "t string")
    assert df.select(X.word_count("t")).first()[0] == 5
    assert df.select(X.clean_text("t")).first()[0] == "a b c d e"
