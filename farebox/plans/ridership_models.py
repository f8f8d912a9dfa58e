"""Ridership model jobs: feature table, regressions, forests, boosted trees and what-if scoring.

Fitted models are saved under the shared work folder.  Within a session the
fitted forest is reused by the jobs that report on it; the remote-work model
is saved at a stable path per data folder and reloaded instead of refitted
when it is already there.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.ml import boosting
from farebox.ml import features as FT
from farebox.ml import ridership as M
from farebox.operators.ordering import among_first, seeded_split
from farebox.plans import trip_cleaning
from farebox.session import fresh_path, work_path
from farebox.sources.files import read_source, save_table, table_version

_FITTED: dict = {}
SHARES = [float(v) for v in range(0, 101, 10)]


def _key(spark: SparkSession, data_dir: str, name: str):
    return (spark.sparkContext.applicationId, data_dir, table_version(spark, data_dir, "trip_records"), name)


def _data_key(spark: SparkSession, data_dir: str) -> str:
    """Folder key for models saved per library version and state of the feed."""
    from farebox import __version__
    return hashlib.sha1(f"{__version__}:{table_version(spark, data_dir, 'trip_records')}".encode()).hexdigest()[:16]


# ---------------------------------------------------------------- splits

def seeded_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned trips split 80/20 in a seeded random order of record_id (seed 42)."""
    key = _key(spark, data_dir, "seeded")
    if key not in _FITTED:
        cleaned = trip_cleaning.cleaned_trips(spark, data_dir)
        split = seeded_split(cleaned, "record_id", 0.2, 42)
        path = fresh_path(spark, "splits", "seeded")
        save_table(split, path, "parquet")
        _FITTED[key] = path
    rows = spark.read.parquet(_FITTED[key])
    # the split left the test rows in the last few files
    return rows.filter("split = 'train'").drop("split"), rows.filter("split = 'test'").drop("split").repartition("record_id")


def time_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned trips with both weather values, split by the time-ordered 80/20 split of the feed."""
    key = _key(spark, data_dir, "timed")
    if key not in _FITTED:
        _FITTED[key] = among_first(trip_cleaning.trips(spark, data_dir, "service_date"), ["service_date", "record_id"],
                                   F.to_date("service_date"))
    rows = trip_cleaning.cleaned_trips(spark, data_dir).dropna(subset=["temperature", "precipitation"])
    return rows.filter(_FITTED[key]), rows.filter(~_FITTED[key])


# ---------------------------------------------------------------- feature table

def ridership_feature_table(spark: SparkSession, data_dir: str, levels_path: str | None = None) -> DataFrame:
    """Model input per cleaned record: base features, route and stop positions, label.

    The fitted level lists are saved so new data maps to the same positions.
    """
    cleaned = trip_cleaning.cleaned_trips(spark, data_dir)
    indexer = FT.fit_level_indexer(cleaned)
    indexer.write().overwrite().save(levels_path or fresh_path(spark, "models", "levels"))
    return FT.feature_table(cleaned, indexer)


# ---------------------------------------------------------------- forest family

def forest_bundle(spark: SparkSession, data_dir: str) -> dict:
    """The default ridership forest, fitted once per session and saved with its feature names.

    ``fitted`` is the model as fitted, ``model`` the one read back.
    """
    key = _key(spark, data_dir, "forest")
    if key not in _FITTED:
        train, test = seeded_rows(spark, data_dir)
        model = M.fit_full_model(train, M.forest_estimator(depth=15))
        path = fresh_path(spark, "models", "ridership_forest")
        model.write().overwrite().save(path)
        names = FT.feature_names(model)
        spark.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, feature string") \
            .write.mode("overwrite").parquet(path + "_features")
        _FITTED[key] = {"path": path, "fitted": model, "train_mean": M.label_stats(train)[1]}
    bundle = dict(_FITTED[key])
    bundle["model"] = PipelineModel.load(bundle["path"])
    bundle["train"], bundle["test"] = seeded_rows(spark, data_dir)
    return bundle


def ridership_forest_model(spark: SparkSession, data_dir: str, predictions_path: str | None = None) -> DataFrame:
    """Test error (rmse, mae, r2, mape) of the default forest, scored by the reloaded saved model."""
    b = forest_bundle(spark, data_dir)
    pred = M.score(b["model"], b["test"])
    save_table(pred.select("record_id", "label", "prediction"),
               predictions_path or fresh_path(spark, "predictions", "ridership_forest"), "parquet")
    return M.metrics_frame(spark, M.regression_metrics(pred, b["train_mean"]))


def gradient_boosted_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of boosted regression trees (100 rounds, rate 0.1, subsample 0.8, depth 3)."""
    train, test = seeded_rows(spark, data_dir)
    model = M.fit_full_model(train, M.boosted_estimator())
    pred = M.score(model, test)
    return M.metrics_frame(spark, M.regression_metrics(pred, M.label_stats(train)[1]))


def deep_boosted_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of boosted trees of depth 5 that each see 80% of the rows and features (100 rounds, rate 0.1)."""
    train, test = seeded_rows(spark, data_dir)
    preparation = M.fit_preparation(train)
    model = boosting.fit_boosted_trees(M.score(preparation, train).select("features", "label"))
    pred = model.transform(M.score(preparation, test).select("features", "label"))
    return M.metrics_frame(spark, M.regression_metrics(pred, model.start))


def ridership_predictions_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted ridership per service date over the forest's test rows."""
    b = forest_bundle(spark, data_dir)
    pred = M.score(b["model"], b["test"])
    return (pred.groupBy("service_date")
            .agg(F.sum("label").alias("actual_sum"), F.sum("prediction").alias("predicted_sum"),
                 F.count(F.lit(1)).alias("records")))


def forest_feature_importance(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The forest's impurity importances, ranked, top twenty."""
    return M.importance_frame(spark, forest_bundle(spark, data_dir)["model"], top_n)


def model_save_restore(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the fitted forest with its preparation, load it back and score the test rows with both."""
    b = forest_bundle(spark, data_dir)
    target = path or fresh_path(spark, "models", "ridership_forest_copy")
    b["fitted"].write().overwrite().save(target)
    restored = PipelineModel.load(target)
    before = M.score(b["fitted"], b["test"]).select(*b["test"].columns, F.col("prediction").alias("prediction_before"))
    return M.score(restored, before).select("record_id", "prediction_before", F.col("prediction").alias("prediction_after"))


def ridership_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of linear, ridge, lasso, forest (depth 20) and boosted trees on one split."""
    train, test = seeded_rows(spark, data_dir)
    n, mean, sd = M.label_stats(train)
    frames = []
    kinds = "linear", "ridge", "lasso", "random_forest", "gradient_boosting"
    models = M.fit_on_same_features(train, {kind: M.full_estimator(kind, n, sd) for kind in kinds})
    for kind, model in models.items():
        metrics = M.regression_metrics(M.score(model, test), mean)
        frames.append(M.metrics_frame(spark, metrics, kind))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- base-feature linear models

def _linear(spark, data_dir, kind, quadratic=False):
    key = _key(spark, data_dir, f"linear-{kind}-{quadratic}")
    if key not in _FITTED:
        train, _ = time_rows(spark, data_dir)
        _FITTED[key] = M.linear_base_pipeline(train, kind, quadratic)
    return _FITTED[key]


def linear_ridership_regression(spark: SparkSession, data_dir: str, predictions_path: str | None = None) -> DataFrame:
    """Least-squares coefficients on the scaled base features (plus intercept)."""
    model = _linear(spark, data_dir, "linear")
    _, test = time_rows(spark, data_dir)
    save_table(M.score(model, test).select("record_id", "label", "prediction"),
               predictions_path or fresh_path(spark, "predictions", "linear"), "parquet")
    return M.coefficients_frame(spark, model)


def ridge_ridership_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (alpha 1.0) coefficients on the scaled base features."""
    return M.coefficients_frame(spark, _linear(spark, data_dir, "ridge"))


def lasso_ridership_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso (alpha 0.1) coefficients on the scaled base features."""
    return M.coefficients_frame(spark, _linear(spark, data_dir, "lasso"))


def complete_rows(rows: DataFrame) -> DataFrame:
    """The rows that miss none of the base features."""
    return rows.dropna(subset=FT.BASE_FEATURES)


def complete_model(spark: SparkSession, data_dir: str, kind: str, quadratic: bool = False) -> dict:
    """A linear model of the base features and its test rows, without rows that miss any feature."""
    key = _key(spark, data_dir, f"complete-{kind}-{quadratic}")
    train, test = (complete_rows(rows) for rows in time_rows(spark, data_dir))
    if key not in _FITTED:
        _FITTED[key] = M.linear_base_pipeline(train, kind, quadratic)
    return {"model": _FITTED[key], "test": test}


def linear_ridership_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base features of the linear, ridge and lasso models, ranked by the size of their coefficients."""
    rows = []
    for kind in ("linear", "ridge", "lasso"):
        sizes = abs(complete_model(spark, data_dir, kind)["model"].stages[-1].coefficients.toArray())
        ranked = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
        rows += [(kind, FT.BASE_FEATURES[i], float(sizes[i]), rank) for rank, i in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def linear_residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Distribution of test residuals (actual - predicted) of the least-squares model."""
    model = _linear(spark, data_dir, "linear")
    _, test = time_rows(spark, data_dir)
    res = M.score(model, test).select((F.col("label") - F.col("prediction")).alias("r"))
    b = res.agg(F.min("r").alias("lo"), F.max("r").alias("hi")).first()
    lo, hi = (b["lo"] or 0.0), (b["hi"] or 0.0)
    width = (hi - lo) / bins if hi > lo else 1.0
    counts = (res.withColumn("bin", F.least(F.floor((F.col("r") - lo) / width), F.lit(bins - 1)).cast("int"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count"), F.avg("r").alias("mean_residual")))
    dense = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (dense.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * width).alias("bin_start"),
                    F.coalesce("count", F.lit(0)).alias("count"), "mean_residual"))


# ---------------------------------------------------------------- remote-work model and what-if

def remote_work_bundle(spark: SparkSession, data_dir: str, refit: bool = False) -> dict:
    """The elastic-net remote-work model and its test rows, reloaded when already saved."""
    base = work_path(spark, "models", _data_key(spark, data_dir), "remote_work_elastic_net")
    if not refit:
        try:  # the test rows are written last, so the model is whole where they are
            test = spark.read.parquet(base + "/test_rows")
            return {"model": PipelineModel.load(base + "/model"), "test": test}
        except AnalysisException as missing:
            if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
    train, test = time_rows(spark, data_dir)
    model = M.linear_base_pipeline(train, "elastic_net", quadratic=True)
    model.write().overwrite().save(base + "/model")
    save_table(test, base + "/test_rows", "parquet")
    return {"model": PipelineModel.load(base + "/model"), "test": spark.read.parquet(base + "/test_rows")}


def remote_work_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net coefficients over the 44 degree-2 terms of the scaled base features."""
    return M.coefficients_frame(spark, remote_work_bundle(spark, data_dir, refit=True)["model"], quadratic=True)


def _baseline(test: DataFrame):
    return test.orderBy("record_id").limit(1)


def remote_work_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ridership for remote shares 0..100 around the baseline, varying weekend and holiday."""
    b = remote_work_bundle(spark, data_dir)
    variants = F.array(
        F.struct(F.lit("base").alias("varied"), F.lit(None).cast("int").alias("wk"), F.lit(None).cast("int").alias("hol")),
        *[F.struct(F.lit("is_weekend").alias("varied"), F.lit(v).alias("wk"), F.lit(None).cast("int").alias("hol"))
          for v in (0, 1)],
        *[F.struct(F.lit("is_holiday").alias("varied"), F.lit(None).cast("int").alias("wk"), F.lit(v).alias("hol"))
          for v in (0, 1)])
    grid = (_baseline(b["test"])
            .withColumn("_share", F.explode(F.array(*[F.lit(v) for v in SHARES])))
            .withColumn("_v", F.explode(variants))
            .withColumns({
                "remote_work_percent": F.col("_share"),
                "varied": F.col("_v.varied"),
                "service_is_weekend": F.coalesce(F.col("_v.wk").cast("boolean"), F.col("service_is_weekend")),
                "is_holiday": F.coalesce(F.col("_v.hol").cast("boolean"), F.col("is_holiday"))}))
    pred = b["model"].transform(grid)
    return pred.select("remote_work_percent", "varied",
                       F.col("service_is_weekend").cast("int").alias("is_weekend"),
                       F.col("is_holiday").cast("int").alias("is_holiday"), "prediction")


def sensitivity_to_values(model: PipelineModel, baseline: DataFrame, shares: DataFrame, values: list[tuple[str, float]]) -> DataFrame:
    """Predictions around one ``baseline`` row for remote-work ``shares`` and single other changes.

    ``shares`` has remote_work_percent.  ``values`` lists features and their new values; each is applied
    to every share, one at a time, next to a row of each share alone (varied 'base').
    """
    base = FT.base_columns(baseline).select(*FT.BASE_FEATURES).first()
    changes = F.array(*[F.struct(F.lit(name).alias("varied"), F.lit(value).cast("double").alias("value"))
                        for name, value in [("base", None), *values]])
    grid = shares.select(F.col("remote_work_percent").cast("double"), F.explode(changes).alias("_c")).select("remote_work_percent", "_c.*")
    if base is None:  # nothing to start from
        return grid.limit(0).withColumn("prediction", F.lit(0.0))
    kept = {name: F.lit(value) for name, value in base.asDict().items() if name != "remote_work_percent"}
    varied = {name for name, _ in values}
    rows = grid.withColumns({name: F.when(F.col("varied") == name, F.col("value")).otherwise(value) if name in varied else value
                             for name, value in kept.items()})
    return model.transform(rows).select("remote_work_percent", "varied", "value", "prediction")


def custom_remote_work_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ridership for the remote-work shares and weather values that the scenarios name."""
    given = read_source(spark, data_dir, "scenarios")
    b = complete_model(spark, data_dir, "elastic_net", quadratic=True)
    weather = given.select("temperature", "precipitation").unpivot([], ["temperature", "precipitation"], "varied", "value")
    return sensitivity_to_values(b["model"], _baseline(b["test"]), given.select("remote_work_percent").dropna().distinct(),
                                 [tuple(r) for r in weather.dropna().distinct().collect()])


def scenario_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ridership of each named what-if scenario applied to the baseline trip."""
    b = remote_work_bundle(spark, data_dir)
    base = _baseline(b["test"]).first()
    scen = read_source(spark, data_dir, "scenarios")
    rows = scen.select(
        "scenario_id",
        F.coalesce("scenario_name", F.concat(F.lit("Scenario "), F.col("scenario_id").cast("string")))
        .alias("scenario_name"),
        F.coalesce("remote_work_percent", F.lit(base["remote_work_percent"])).alias("remote_work_percent"),
        F.coalesce(F.col("is_weekend").cast("boolean"), F.lit(base["service_is_weekend"])).alias("service_is_weekend"),
        F.coalesce(F.col("is_holiday").cast("boolean"), F.lit(base["is_holiday"])).alias("is_holiday"),
        F.coalesce("temperature", F.lit(base["temperature"])).alias("temperature"),
        F.coalesce("precipitation", F.lit(base["precipitation"])).alias("precipitation"),
        *[F.lit(base[c]).alias(c) for c in ("service_month", "service_day", "service_dayofweek")])
    pred = b["model"].transform(rows)
    return pred.select("scenario_id", "scenario_name", "remote_work_percent",
                       F.col("service_is_weekend").cast("int").alias("is_weekend"),
                       F.col("is_holiday").cast("int").alias("is_holiday"), "temperature", "precipitation",
                       "prediction")


def latest_features(rows: DataFrame) -> DataFrame:
    """The base features of each route's row with the largest (service_date, record_id).

    Only rows of a route's last day are compared whole, as Spark sorts all rows for such a comparison.
    """
    last_days = rows.groupBy("route_id").agg(F.max("service_date").alias("service_date"))
    return (rows.join(F.broadcast(last_days), ["route_id", "service_date"], "left_semi").groupBy("route_id")
            .agg(F.max_by(F.struct(*FT.BASE_FEATURES), "record_id").alias("_b")).select("route_id", "_b.*"))


def remote_work_forecast(spark: SparkSession, data_dir: str, steps: int = 12) -> DataFrame:
    """Per route: twelve steps with the remote share rising linearly to min(s + 20, 100)."""
    b = remote_work_bundle(spark, data_dir)
    latest = latest_features(b["test"])
    s = F.col("remote_work_percent")
    end = F.least(s + 20.0, F.lit(100.0))
    span = max(steps - 1, 1)
    grid = (latest.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
            .withColumn("remote_work_percent", s + (end - s) * (F.col("step") - 1) / F.lit(float(span))))
    pred = b["model"].transform(grid)
    return pred.select("route_id", F.col("step").cast("int"), "remote_work_percent", "prediction")


#: Remote-work shares of two years' planning, month by month.
PLANNED_SHARES = (30, 35, 40, 45, 50, 55, 60, 65, 70, 70, 70, 65, 60, 55, 50, 45, 40, 35, 30, 30, 30, 35, 40, 45)


def planned_remote_work_forecast(spark: SparkSession, data_dir: str, shares=PLANNED_SHARES, steps: int | None = None) -> DataFrame:
    """Per route: predictions along a chosen path of remote-work shares; the last share holds for further steps."""
    b = complete_model(spark, data_dir, "elastic_net", quadratic=True)
    steps = len(shares) if steps is None else steps
    path = [float(shares[min(i, len(shares) - 1)]) for i in range(steps)]
    latest = latest_features(b["test"].where("route_id is not null"))
    grid = latest.drop("remote_work_percent").select("*", F.posexplode(F.array(*map(F.lit, path))).alias("_i", "remote_work_percent"))
    return b["model"].transform(grid).select("route_id", (F.col("_i") + 1).alias("step"), "remote_work_percent", "prediction")


def sensitivity_mean_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted ridership per remote share and weekend flag over the sensitivity grid."""
    return (remote_work_sensitivity(spark, data_dir)
            .groupBy("remote_work_percent", "is_weekend")
            .agg(F.avg("prediction").alias("mean_prediction"), F.count(F.lit(1)).alias("rows")))


def forecast_timeline(spark: SparkSession, data_dir: str, history: int = 24) -> DataFrame:
    """Per forecast route: the last 24 observed service dates, then the forecast steps."""
    forecast = remote_work_forecast(spark, data_dir)
    routes = forecast.select("route_id").distinct()
    daily = (trip_cleaning.cleaned_trips(spark, data_dir).groupBy("route_id", "service_date")
             .agg(F.avg("ridership").alias("value"), F.avg("remote_work_percent").alias("remote_work_percent"))
             .join(routes, "route_id", "left_semi"))
    recent = Window.partitionBy("route_id").orderBy(F.desc("service_date"))
    hist = (daily.withColumn("_k", F.row_number().over(recent)).filter(F.col("_k") <= history)
            .select("route_id", (-F.col("_k")).cast("int").alias("period"), F.lit("history").alias("segment"),
                    "value", "remote_work_percent"))
    fut = forecast.select("route_id", (F.col("step") - 1).cast("int").alias("period"),
                          F.lit("forecast").alias("segment"), F.col("prediction").alias("value"),
                          "remote_work_percent")
    return hist.unionByName(fut)


def ranked_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario predictions ranked from the highest predicted ridership down."""
    return scenario_predictions(spark, data_dir).orderBy(F.desc("prediction"), "scenario_id")
