"""Cleaning, encoding, splitting and validation jobs against SQL and by their laws."""

import pytest
from pyspark.sql import functions as F

from farebox.functions.clock import clock_seconds
from farebox.operators import cleaning as C
from farebox.operators.records import distinct_records
from farebox.plans import trip_cleaning as P
from tests.helpers import assert_same, duck

CASES = [
    (P.clean_trip_records, P.CLEAN_TRIP_RECORDS_SQL),
    (P.impute_trip_means, P.IMPUTE_TRIP_MEANS_SQL),
    (P.zscore_outlier_flags, P.ZSCORE_OUTLIER_FLAGS_SQL),
    (P.iqr_outlier_flags, P.IQR_OUTLIER_FLAGS_SQL),
    (P.one_hot_route_encoding, P.ONE_HOT_ROUTE_ENCODING_SQL),
    (P.first_seen_route_codes, P.FIRST_SEEN_ROUTE_CODES_SQL),
    (P.trip_utilization_prep, P.TRIP_UTILIZATION_PREP_SQL),
    (P.record_time_features, P.RECORD_TIME_FEATURES_SQL),
    (P.time_ordered_split, P.TIME_ORDERED_SPLIT_SQL),
    (P.trip_feed_validation, P.TRIP_FEED_VALIDATION_SQL),
    (P.late_record_lag_profile, P.LATE_RECORD_LAG_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_seeded_split_is_exact_and_repeatable(spark, odd_dir):
    a = P.seeded_random_split(spark, odd_dir)
    n = a.count()
    assert a.filter("split = 'train'").count() == (n * 4) // 5
    b = P.seeded_random_split(spark, odd_dir)
    diff = a.join(b.withColumnRenamed("split", "s2"), "record_id").filter("split <> s2").count()
    assert diff == 0
    shuffled = P.trips(spark, odd_dir).select("record_id").repartition(3)
    from farebox.operators.ordering import seeded_split
    c = seeded_split(shuffled, "record_id", 0.2, 42)
    assert c.join(a.withColumnRenamed("split", "s2"), "record_id").filter("split <> s2").count() == 0


def test_time_split_train_precedes_test(spark, mid_dir):
    out = P.time_ordered_split(spark, mid_dir)
    stats = out.groupBy("split").agg(F.min("position").alias("lo"), F.max("position").alias("hi"))
    d = {r["split"]: (r["lo"], r["hi"]) for r in stats.collect()}
    assert d["train"][1] < d["test"][0]
    assert d["train"][0] == 0


def test_clean_column_names_and_collisions():
    assert C.clean_column_name("Ridership (pax)") == "ridership_pax"
    assert C.clean_column_name("Trip\\ID") == "trip_id"
    assert C.clean_column_name("Remote-Work.Percent") == "remote_work_percent"
    with pytest.raises(ValueError):
        C.clean_column_names(["Stop ID", "stop-id"])


def test_fill_with_fractional_median_and_ties(spark):
    df = spark.createDataFrame([(1, 1, "b"), (2, 2, "a"), (3, None, "b"), (4, None, "a"), (5, 5, None)],
                               "k long, v long, s string")
    med = C.fit_fill_values(df, ["v"], "median")
    assert med["v"] == 2.0
    assert C.most_frequent(df, "s") == "a"
    out = {r["k"]: r["v"] for r in C.apply_fill(df, med).collect()}
    assert out[3] == 2.0 and isinstance(out[3], float)


def test_outlier_replacement_threshold(spark):
    df = spark.createDataFrame([(float(x),) for x in [100, 150, 120, 80, 1000]], "ridership double")
    kept = [r[0] for r in C.fill_and_tame(df, ["ridership"], 3.0).collect()]
    assert 1000.0 in kept
    tamed = [r[0] for r in C.fill_and_tame(df, ["ridership"], 1.5).collect()]
    assert 1000.0 not in tamed and 120.0 in tamed


def test_whole_records_are_compared_only_where_they_meet(spark):
    """Copies are dropped after the shuffle, so no task keeps a table of all records that it reads."""
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b"), (None, "b")], "record_id long, route_id string")
    once = distinct_records(rows)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan[plan.index("Exchange hashpartitioning(record_id"):]
    assert sorted(map(str, once.collect())) == sorted(map(str, set(rows.collect())))


def test_clock_times_are_parsed_before_records_are_kept(spark):
    rows = spark.createDataFrame([("25:10:00",), ("7:5",), ("",), (None,), ("08:01:02x",)], "t string")
    assert [r[0] for r in rows.select(clock_seconds("t")).collect()] == [90600, None, None, None, 28862]


def test_one_hot_arrays_hold_a_one_at_the_place_of_their_level(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("c",), ("new",), (None,)], "r string")
    assert [r[0] for r in rows.select(C.one_hot_array("r", ["a", "b", "c"])).collect()] == [
        [1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]
    assert [r[0] for r in rows.select(C.one_hot_array("r", ["b"])).collect()] == [[0], [1], [0], [0], [0]]
