"""Round trips, GeoJSON loading, folder scans, merged tables and streams."""

import datetime
import json
import os
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from farebox.plans import io_jobs as P
from farebox.session import fresh_path
from farebox.sources import documents, geojson
from farebox.sources.files import load_table
from farebox.sources.schemas import FEEDBACK, TRIP_RECORDS
from farebox.streaming import jobs
from tests.helpers import assert_same


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_exported_csv_files_stay_small(spark, odd_dir, monkeypatch, tmp_path):
    """One task reads a whole file, so a file has few rows however large the table is."""
    monkeypatch.setattr(P, "CSV_FILE_ROWS", 100, raising=False)
    got = P.trips_csv_round_trip(spark, odd_dir, f"{tmp_path}/trips.csv")
    assert max(r["count"] for r in got.groupBy(F.input_file_name()).count().collect()) == 100


def test_csv_round_trip_is_exact(spark, odd_dir):
    got = P.trips_csv_round_trip(spark, odd_dir)
    src = spark.read.schema(TRIP_RECORDS).parquet(f"{odd_dir}/trip_records.parquet")
    src = src.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in
                           ("route_id", "stop_id", "trip_id", "departure_time", "arrival_time")})
    got = got.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in
                           ("route_id", "stop_id", "trip_id", "departure_time", "arrival_time")})
    assert got.schema == src.schema
    assert _multiset(got) == _multiset(src)


def test_json_round_trip_is_exact(spark, odd_dir):
    got = P.feedback_json_round_trip(spark, odd_dir)
    src = spark.read.schema(FEEDBACK).parquet(f"{odd_dir}/feedback.parquet")
    assert _multiset(got) == _multiset(src)


def test_missing_path_and_unknown_type_fail(spark, tmp_path):
    with pytest.raises(AnalysisException):
        load_table(spark, str(tmp_path / "absent.csv"), TRIP_RECORDS)
    with pytest.raises(ValueError):
        load_table(spark, str(tmp_path / "table.xlsx"), TRIP_RECORDS)


def test_geojson_load_equals_located_stops(spark, odd_dir):
    got = P.stops_geojson_load(spark, odd_dir)
    exp = (spark.read.parquet(f"{odd_dir}/stops.parquet")
           .dropna(subset=["longitude", "latitude"])
           .select("stop_id", "stop_name", "route_id", "zone_id", "longitude", "latitude"))
    assert _multiset(got) == _multiset(exp)


@pytest.mark.parametrize("job,sql", [(P.zones_geojson_load, P.ZONES_GEOJSON_LOAD_SQL), (P.feedback_json_array_load, P.FEEDBACK_JSON_ROUND_TRIP_SQL)])
def test_documents_load_equals_sql(spark, odd_dir, mid_dir, job, sql):
    for folder in (odd_dir, mid_dir):
        assert_same(job(spark, folder), sql, folder, 15)


def test_shapes_of_every_type_in_small_documents(spark, tmp_path):
    at = lambda *xy: [{"x": x, "y": y} for x, y in xy]
    ring, hole = at((0.1, 1e-9), (3.0, 0.0), (0.0, 1 / 3), (0.1, 1e-9)), at((0.2, 0.1), (0.3, 0.1), (0.2, 0.2), (0.2, 0.1))
    whole = [(1, "Point", [[at((5.5, -7.25))]]), (2, "Polygon", [[ring, hole]]), (3, "MultiPolygon", [[ring, hole], [hole]]), (4, "MultiPolygon", [[ring]])]
    broken = [(5, "Point", [[ring]]), (6, "Polygon", [[ring], [hole]]), (7, "Polygon", [[ring, None]]), (8, "MultiPolygon", []), (9, "Polygon", None),
              (10, "Point", [[at((None, 1.0))]]), (11, "Point", [[at((float("nan"), 1.0))]]), (12, "Line", [[ring]]), (13, None, [[ring]]), (14, "Polygon", [[[]]])]
    df = spark.createDataFrame(whole + broken, f"id long, geometry_type string, coordinates {geojson.COORDINATES}")
    path = geojson.write_shapes(df, str(tmp_path / "shapes.geojson"), ["id"], size=2)
    files = [json.loads(f.read_text()) for f in (tmp_path / "shapes.geojson").glob("part-*")]
    assert sum(len(f["features"]) for f in files) == 14 and len(files) > 3 and {f["type"] for f in files} == {"FeatureCollection"}
    got = geojson.read_shapes(spark, path, df.select("id").schema).orderBy("id").collect()
    assert [(r.id, r.geometry_type, [[[v.asDict() for v in ring] for ring in part] for part in r.coordinates]) for r in got] == whole


def test_damaged_document_does_not_stop_the_others(spark, tmp_path):
    """The documents are made up for the test; the second one ends in the middle of a record."""
    for name, text in {"a": '[{"n": 1, "t": "x\\n]"},\n {"n": null}]', "b": '[{"n": 5}, {"n": ', "c": '[]', "d": '[{"t": ""}]'}.items():
        (tmp_path / f"{name}.json").write_text(text)
    schema = spark.createDataFrame([], "n long, t string").schema
    got = documents.read_array_documents(spark, str(tmp_path), schema)
    assert _multiset(got) == [(1, "x\n]"), (None, ""), (None, None)]
    empty = documents.write_array_documents(got.limit(0), str(tmp_path / "none"))
    assert documents.read_array_documents(spark, empty, schema).count() == 0


def test_missing_scan_folder_gives_no_rows(spark, tmp_path):
    assert P.monthly_file_contributions(spark, str(tmp_path / "nothing")).count() == 0


def _records(spark, rows):
    # Made-up counter records for the test.
    return spark.createDataFrame(
        rows, "record_id long, service_date timestamp_ntz, stop_id string, ridership long, "
              "recorded_at timestamp_ntz, route_id string")


def test_replayed_batches_change_nothing(spark):
    import datetime as dt
    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    b1 = _records(spark, [(1, d1, "S1", 10, d1, "R1"), (2, d1, "S1", None, d1, "R1"),
                          (2, d1, "S1", None, d1, "R1"), (3, d2, None, 5, d2, "R1")])
    b2 = _records(spark, [(1, d1, "S1", 10, d1, "R1"), (4, d1, "S1", 7, d2, "R1"),
                          (5, d2, "S2", None, d2, "R2")])
    root = fresh_path(spark, "test", "merge")
    for b in (b1, b2, b2, b1):
        P.merge_stop_batch(spark, root, b)
    got = {(r["service_date"], r["stop_id"]): (r["records"], r["ridership_sum"], r["last_recorded_at"])
           for r in P.daily_stop_rows(spark, root).collect()}
    assert got == {(d1, "S1"): (3, 17, d2), (d2, "S2"): (1, 0, d2)}


def _chunked(spark, src, n, folder):
    df = src.withColumn("_p", F.monotonically_increasing_id())
    ids = sorted(r[0] for r in df.select("_p").collect())
    step = len(ids) // n + 1
    files = []
    for i in range(n):
        lo, hi = ids[min(i * step, len(ids) - 1)], ids[min((i + 1) * step, len(ids)) - 1]
        path = f"{folder}/staged-{i}"
        df.filter((F.col("_p") >= lo) & (F.col("_p") <= hi)).drop("_p").coalesce(1) \
            .write.mode("overwrite").parquet(path)
        files.append(path)
    return files


def _deliver(stage, source):
    os.makedirs(source, exist_ok=True)
    for f in os.listdir(stage):
        if f.endswith(".parquet"):
            os.link(os.path.join(stage, f), os.path.join(source, os.path.basename(stage) + f))


def test_route_stream_survives_restart(spark, odd_dir, tmp_path):
    src = spark.read.parquet(f"{odd_dir}/trip_records.parquet")
    stages = _chunked(spark, src, 4, str(tmp_path / "stage"))
    source, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for s in stages[:2]:
        _deliver(s, source)
    jobs.daily_route_ridership_stream(spark, source, table, ckpt)
    for s in stages[2:]:
        _deliver(s, source)
    got = jobs.daily_route_ridership_stream(spark, source, table, ckpt)
    assert_same(got, """SELECT service_date, route_id, count(*) AS records,
        CAST(coalesce(sum(ridership), 0) AS BIGINT) AS ridership_sum,
        count_if(recorded_at > service_date + INTERVAL 48 HOUR) AS late_records
        FROM (SELECT DISTINCT * FROM trip_records) t WHERE route_id IS NOT NULL GROUP BY 1, 2""", odd_dir)


def test_feedback_stream_equals_batch_scoring(spark, odd_dir, tmp_path):
    from farebox.plans import feedback_reports as FR
    src = spark.read.parquet(f"{odd_dir}/feedback.parquet")
    stages = _chunked(spark, src, 3, str(tmp_path / "stage"))
    source, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _deliver(stages[0], source)
    jobs.feedback_sentiment_stream(spark, source, sink, ckpt)
    for s in stages[1:]:
        _deliver(s, source)
    got = jobs.feedback_sentiment_stream(spark, source, sink, ckpt)
    assert got.count() == got.select("feedback_id").distinct().count()
    assert_same(got.select(*jobs.SCORED_COLUMNS), FR.FEEDBACK_SENTIMENT_SCORING_SQL, odd_dir)


def test_replayed_batches_outside_utc(spark, tmp_path):
    """The records are made up; one is delivered again late, and the second batch is merged twice."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    day = lambda d, h=0: datetime.datetime(2024, 3, d, h)
    first = _records(spark, [(1, day(30), "S1", 10, day(30, 5), "R1"), (2, day(31), "S1", 5, day(31, 5), "R1")])
    second = _records(spark, [(1, day(30), "S1", 10, day(30, 5), "R1"), (3, day(31), "S1", 7, day(31, 6), "R1"), (4, None, "S1", 7, day(31, 6), "R1")])
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Asia/Kolkata"
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        root = str(tmp_path / "table")
        assert P.daily_stop_rows(spark, root).count() == 0
        for batch, name in ((first, "a"), (second, "b"), (second, "b"), (first, None), (first.limit(0), "c")):
            P.merge_stop_batch(spark, root, batch, name)
        got = P.daily_stop_rows(spark, root).selectExpr("date_format(service_date, 'dd HH') as d", "records", "ridership_sum").collect()
        assert sorted(map(tuple, got)) == [("30 00", 1, 10), ("31 00", 2, 12)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
