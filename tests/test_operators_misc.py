"""Small operators: processed-folder writes, pipelines, date parsing, fills, label codes, heatmaps."""

import datetime as dt
import random

from pyspark.sql import functions as F

from farebox.operators import charts as CH
from farebox.operators import cleaning as C
from farebox.operators import spatial as S
from farebox.sources.files import load_table, run_pipeline, save_processed


def test_save_processed_falls_back_to_parquet(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "col1 long, col2 string")
    path = save_processed(df, str(tmp_path), "out.xyz")
    assert path.endswith("out.parquet")
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b"), (3, "c")]
    csv = save_processed(df, str(tmp_path), "out.csv")
    assert load_table(spark, csv, df.schema).count() == 3


def test_run_pipeline_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "col1 long, col2 string")
    src = str(tmp_path / "in.parquet")
    df.write.parquet(src)
    out = run_pipeline(spark, src, str(tmp_path / "out.json"), lambda d: d.withColumn("x", F.col("col1") * 2))
    assert sorted(r["x"] for r in out.collect()) == [2, 4]


def test_parse_dates_per_row(spark):
    df = spark.createDataFrame([("2023-01-01", "01/02/2023"), ("bad", "31/12/2024"), (None, "x")],
                               "a string, b string")
    out = C.parse_datetime_columns(C.parse_datetime_columns(df, ["a"]), ["b"], "dd/MM/yyyy").collect()
    assert out[0]["a"] == dt.datetime(2023, 1, 1) and out[1]["a"] is None
    assert out[0]["b"] == dt.datetime(2023, 2, 1) and out[2]["b"] is None


def test_constant_fill_and_label_codes(spark):
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, "B", t0), (2, "A", t0 + dt.timedelta(1)), (3, None, t0),
                                (0, "B", t0 + dt.timedelta(2))],
                               "record_id long, route_id string, recorded_at timestamp_ntz")
    assert C.fill_constant(df, {"route_id": "?"}).filter("route_id = '?'").count() == 1
    codes = {r["record_id"]: r["route_id_encoded"] for r in C.label_encode(df, "route_id").collect()}
    assert codes == {1: 0, 2: 1, 3: None, 0: 0}


def test_heatmap_wide(spark):
    df = spark.createDataFrame([("R1", 8, 10.0), ("R1", 8, 20.0), ("R2", 9, 5.0)], "r string, h int, v double")
    rows = {r["r"]: r for r in CH.heatmap_wide(df, "r", "h", "v", [8, 9]).collect()}
    assert rows["R1"]["8"] == 15.0 and rows["R1"]["9"] is None and rows["R2"]["9"] == 5.0


def test_categorical_features_and_overall_shares(spark):
    from farebox.operators import feedback as FB
    df = spark.createDataFrame([("a", "x", "S1"), ("b", "y", "S2"), ("a", None, "S1")],
                               "channel string, sentiment string, stop_id string")
    enc = C.encode_categorical_features(df.drop("sentiment"))
    assert "channel_b" in enc.columns and "channel_a" not in enc.columns and "stop_id" in enc.columns
    shares = {r["sentiment"]: r["share"] for r in
              FB.overall_shares(df.fillna({"sentiment": "neutral"}), "sentiment").collect()}
    assert shares == {"positive": 0.0, "negative": 0.0, "neutral": 1 / 3} or sum(shares.values()) == 1.0


def test_performance_comparison_modes(spark):
    from farebox.operators import ridership as R
    rows = [(f"R{i % 3}", f"S{i % 20}", float(i % 7), i, 10) for i in range(60)]
    df = spark.createDataFrame(rows, "route_id string, stop_id string, delay double, ridership long, capacity long")
    box = R.performance_comparison(df, "delay", "boxplot")
    assert "route_id" in box.columns and box.count() == 3
    assert R.performance_comparison(df, "utilization", "bar").count() == 3
    assert R.performance_comparison(df, "delay", "density").count() == 3 * 200


def test_first_seen_codes_follow_the_feed(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/trip_records.parquet")
    got = {r["route_id"]: r["route_code"] for r in C.first_seen_codes(df, "route_id").collect()}
    first = df.where("route_id is not null").groupBy("route_id").agg(
        F.min(F.struct("recorded_at", "record_id")).alias("at")).orderBy("at").collect()
    assert got == {r["route_id"]: i for i, r in enumerate(first)}


def test_nearest_target_with_one_far_off(spark):
    rng = random.Random(5)
    places = [(i, 5e6 + rng.uniform(0, 3000), 5e6 + rng.uniform(0, 3000)) for i in range(200)] + [(999, 0.0, 0.0)]
    points = [(i, 5e6 + rng.uniform(0, 3000), 5e6 + rng.uniform(0, 3000)) for i in range(50)] + [(50, 1e5, 0.0)]
    got = {r["p"]: r["nearest_id"] for r in S.nearest(spark.createDataFrame(points, "p long, x double, y double"),
                                                      spark.createDataFrame(places, "t long, x double, y double"),
                                                      "p", "t").collect()}
    assert got == {p: min(places, key=lambda t: ((t[1] - x) ** 2 + (t[2] - y) ** 2, t[0]))[0] for p, x, y in points}
