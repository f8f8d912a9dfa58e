"""Ridership models: NumPy parity for linear fits, quality laws for trees, what-if laws."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from farebox.ml import features as FT
from farebox.ml import ridership as M
from farebox.operators.ordering import among_first
from farebox.plans import ridership_models as P
from farebox.plans import trip_cleaning


def _design(spark, data_dir):
    train, _ = P.time_rows(spark, data_dir)
    pdf = FT.base_columns(train).select(*FT.BASE_FEATURES, "ridership").toPandas().astype(float)
    x = pdf[FT.BASE_FEATURES].to_numpy()
    mu, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    return (x - mu) / sd, pdf["ridership"].to_numpy()


def _coefs(df):
    d = {r["term"]: r["coefficient"] for r in df.collect()}
    return d


def _cd(z, y, l1, l2, iters=5000):
    """Coordinate descent for RSS/(2n) + l1*|w|_1 + l2/2*|w|^2 with an unpenalised intercept."""
    n, p = z.shape
    zc = z - z.mean(axis=0)
    yc = y - y.mean()
    w = np.zeros(p)
    col = (zc ** 2).sum(axis=0) / n
    r = yc.copy()
    for _ in range(iters):
        delta = 0.0
        for j in range(p):
            old = w[j]
            rho = zc[:, j] @ r / n + col[j] * old
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (col[j] + l2)
            if new != old:
                r -= zc[:, j] * (new - old)
                w[j] = new
                delta = max(delta, abs(new - old))
        if delta < 1e-12:
            break
    return w, y.mean() - z.mean(axis=0) @ w


def test_linear_matches_numpy(spark, mid_dir):
    z, y = _design(spark, mid_dir)
    a = np.column_stack([np.ones(len(y)), z])
    sol = np.linalg.lstsq(a, y, rcond=None)[0]
    got = _coefs(P.linear_ridership_regression(spark, mid_dir))
    assert got["intercept"] == pytest.approx(sol[0], rel=1e-6)
    for name, v in zip(FT.BASE_FEATURES, sol[1:]):
        assert got[name] == pytest.approx(v, rel=1e-5, abs=1e-6)


def test_ridge_matches_closed_form(spark, mid_dir):
    z, y = _design(spark, mid_dir)
    zc, yc = z - z.mean(axis=0), y - y.mean()
    w = np.linalg.solve(zc.T @ zc + 1.0 * np.eye(z.shape[1]), zc.T @ yc)
    got = _coefs(P.ridge_ridership_regression(spark, mid_dir))
    for name, v in zip(FT.BASE_FEATURES, w):
        assert got[name] == pytest.approx(v, rel=1e-5, abs=1e-6)


def test_lasso_matches_coordinate_descent(spark, mid_dir):
    z, y = _design(spark, mid_dir)
    w, b = _cd(z, y, 0.1, 0.0)
    got = _coefs(P.lasso_ridership_regression(spark, mid_dir))
    for name, v in zip(FT.BASE_FEATURES, w):
        assert got[name] == pytest.approx(v, rel=1e-4, abs=1e-5)
    assert got["intercept"] == pytest.approx(b, rel=1e-4)


def test_elastic_net_matches_coordinate_descent(spark, mid_dir):
    z, y = _design(spark, mid_dir)
    terms = FT.quadratic_terms(FT.BASE_FEATURES)
    cols = {f"z_{n}": z[:, i] for i, n in enumerate(FT.BASE_FEATURES)}
    q = np.column_stack([eval(expr, {}, cols) for _, expr in terms])
    w, b = _cd(q, y, 0.05, 0.05)
    got = _coefs(P.remote_work_elastic_net(spark, mid_dir))
    assert len(got) == 45
    for (name, _), v in zip(terms, w):
        assert got[name] == pytest.approx(v, rel=1e-3, abs=1e-4)


def test_forest_beats_mean_and_restores(spark, mid_dir):
    m = {r["metric"]: r["value"] for r in P.ridership_forest_model(spark, mid_dir).collect()}
    b = P.forest_bundle(spark, mid_dir)
    assert m["r2"] > 0
    from farebox.ml.ridership import regression_metrics, score
    base = regression_metrics(score(b["model"], b["test"]), b["train_mean"])
    assert m["rmse"] < base["mean_rmse"]
    pairs = P.model_save_restore(spark, mid_dir)
    assert pairs.filter("prediction_before <> prediction_after").count() == 0
    assert "Join" not in pairs._jdf.queryExecution().toString()
    assert pairs.count() == b["test"].count()
    imp = P.forest_feature_importance(spark, mid_dir).collect()
    assert len(imp) == 20 and all(imp[i]["importance"] >= imp[i + 1]["importance"] for i in range(19))


def test_whatif_laws(spark, mid_dir):
    sens = P.remote_work_sensitivity(spark, mid_dir).collect()
    assert len(sens) == 55
    by_values = {}
    for r in sens:
        by_values.setdefault((r["remote_work_percent"], r["is_weekend"], r["is_holiday"]), set()).add(
            round(r["prediction"], 9))
    assert all(len(v) == 1 for v in by_values.values())
    scen = P.scenario_predictions(spark, mid_dir).collect()
    assert len(scen) == spark.read.parquet(f"{mid_dir}/scenarios.parquet").count()
    fc = P.remote_work_forecast(spark, mid_dir)
    per_route = fc.groupBy("route_id").count().collect()
    assert all(r["count"] == 12 for r in per_route)
    first_last = {(r["route_id"], r["step"]): r["remote_work_percent"] for r in fc.collect()}
    for r in per_route:
        s, e = first_last[(r["route_id"], 1)], first_last[(r["route_id"], 12)]
        assert e == pytest.approx(min(s + 20, 100))


def test_drivers_are_the_sizes_of_the_coefficients(spark, mid_dir):
    got = P.linear_ridership_drivers(spark, mid_dir).collect()
    assert len(got) == 24
    for kind, job in (("linear", P.linear_ridership_regression), ("ridge", P.ridge_ridership_regression), ("lasso", P.lasso_ridership_regression)):
        own = [r for r in got if r.model == kind]
        sizes = {t: abs(c) for t, c in _coefs(job(spark, mid_dir)).items() if t != "intercept"}
        assert {r.feature: pytest.approx(r.importance, rel=1e-4, abs=1e-6) for r in own} == sizes
        assert [r.rank for r in own] == list(range(1, 9)) and [r.importance for r in own] == sorted((r.importance for r in own), reverse=True)


def test_chosen_shares_and_values(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        rows = P.custom_remote_work_sensitivity(spark, folder).collect()
        given = spark.read.parquet(f"{folder}/scenarios.parquet")
        shares, warm, wet = (given.select(c).dropna().distinct().count() for c in ("remote_work_percent", "temperature", "precipitation"))
        assert len(rows) == shares * (1 + warm + wet) and all(r.prediction is not None for r in rows)
        assert len({r[:3] for r in rows}) == len(rows)
    b = P.complete_model(spark, mid_dir, "elastic_net", True)
    share, varied, value, expected = next(r for r in P.custom_remote_work_sensitivity(spark, mid_dir).collect() if r.varied == "temperature")
    changed = b["test"].orderBy("record_id").limit(1).withColumns({"remote_work_percent": F.lit(share), "temperature": F.lit(value)})
    assert b["model"].transform(changed).first().prediction == pytest.approx(expected)


def test_forecast_along_a_chosen_path(spark, mid_dir):
    rows = P.planned_remote_work_forecast(spark, mid_dir, (20, 50), 4).where("route_id = 'R001'").orderBy("step").collect()
    assert [(r.step, r.remote_work_percent) for r in rows] == [(1, 20.0), (2, 50.0), (3, 50.0), (4, 50.0)]
    assert rows[1].prediction == rows[3].prediction != rows[0].prediction
    full = P.planned_remote_work_forecast(spark, mid_dir)
    assert full.count() == 24 * full.select("route_id").distinct().count()


def test_rows_with_missing_flags_and_shares_are_fitted_and_scored(spark, odd_dir):
    train, test = P.time_rows(spark, odd_dir)
    assert train.where("is_holiday is null or remote_work_percent is null").count() > 0
    model = M.linear_base_pipeline(train, "linear")
    assert np.isfinite(model.stages[-1].coefficients.toArray()).all()
    assert M.score(model, test).where("prediction is null or isnan(prediction)").count() == 0


def test_rows_are_split_by_time_without_a_join(spark, mid_dir, odd_dir):
    """The cut through the feed gives each cleaned record the side that its rank gives it."""
    for folder in (mid_dir, odd_dir):
        sides = P.time_rows(spark, folder)
        assert not any("Join" in rows._jdf.queryExecution().toString() for rows in map(P.complete_rows, sides))
        ranked = trip_cleaning.time_ordered_split(spark, folder).select("record_id", "split").distinct()
        for rows, side in zip(sides, ("train", "test")):
            assert rows.count() > 0 and rows.join(ranked.where(F.col("split") == side), "record_id", "left_anti").count() == 0


def test_a_cut_may_fall_anywhere(spark):
    rows = spark.range(40).select((F.col("id") % 3).alias("a"), F.col("id").alias("b")).persist()
    order = [r.b for r in sorted(rows.collect())]
    for share in (0.0, 0.3, 0.35, 0.99, 1.0):
        first = rows.where(among_first(rows, ["a", "b"], F.col("a"), share)).collect()
        assert {r.b for r in first} == set(order[:int(40 * share)])


def test_each_indicator_has_the_name_of_its_level(spark, odd_dir):
    train, _ = P.time_rows(spark, odd_dir)
    stages, _ = M.prepare_full(train)
    prepared = Pipeline(stages=stages).fit(train)
    names = FT.feature_names(prepared)
    for row in prepared.transform(train.where("route_id is not null and stop_id is not null")).limit(50).collect():
        assert row["features"].size == len(names)
        on = {names[i] for i in row["features"].toArray().nonzero()[0] if i >= len(FT.BASE_FEATURES)}
        assert on == {f"route_{row['route_id']}", f"stop_{row['stop_id']}"}


def test_remote_work_model_follows_changed_input(spark, odd_dir, tmp_path):
    feed = spark.read.parquet(f"{odd_dir}/trip_records.parquet")
    intercept = []
    for factor in (1, 3):
        feed.withColumn("ridership", (feed.ridership * factor).cast(feed.schema["ridership"].dataType)) \
            .write.mode("overwrite").parquet(f"{tmp_path}/trip_records.parquet")
        intercept.append(_coefs(P.remote_work_elastic_net(spark, str(tmp_path)))["intercept"])
    assert intercept[1] == pytest.approx(3 * intercept[0], rel=0.05)


def test_rows_split_by_time_are_read_from_the_cleaned_table(spark, odd_dir):
    """No further copy of the cleaned records is written for the split."""
    cleaned = set(trip_cleaning.cleaned_trips(spark, odd_dir).inputFiles())
    assert all(set(rows.inputFiles()) <= cleaned for rows in P.time_rows(spark, odd_dir))


def test_latest_features_are_those_of_the_last_record_of_the_last_day(spark):
    rows = spark.createDataFrame([("a", "2024-01-02", 1, 1.0), ("a", "2024-01-02", 2, 2.0), ("a", "2024-01-01", 9, 3.0),
                                  ("b", "2024-01-01", 4, None), (None, "2024-01-03", 5, 5.0)],
                                 "route_id string, day string, record_id long, temperature double")
    rows = rows.select("*", F.to_timestamp_ntz("day").alias("service_date"),
                       *[F.lit(0).alias(c) for c in FT.BASE_FEATURES if c != "temperature"])
    assert {(r.route_id, r.temperature) for r in P.latest_features(rows).collect()} >= {("a", 2.0), ("b", None)}


def test_held_out_rows_are_scored_by_all_tasks(spark, odd_dir):
    """The seeded order leaves them side by side, so they are dealt out again."""
    _, test = P.seeded_rows(spark, odd_dir)
    assert "hashpartitioning(record_id" in test._jdf.queryExecution().executedPlan().toString()
