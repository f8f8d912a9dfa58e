"""Ridership regression with Spark ML.

Two model families, each a single ``PipelineModel`` that carries its own
preparation:

* tree and full-feature models (forest, boosted trees, and the linear
  variants used for comparison): training-median weather fills, scaled base
  features and sorted route/stop indicators;
* the remote-work model: eight scaled base features expanded to all degree-2
  terms, then an elastic net.

Penalised least squares follows the objective
``RSS/(2n) + l1*|w|_1 + (l2/2)*|w|_2^2``.  Spark scales the label by its
standard deviation inside the solver, which scales the L2 part of
``regParam`` by ``stddev_pop(y)``; ``penalty_params`` does that mapping.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.ml import features as FT
from farebox.ml.tree_models import BoostedRegressor, ForestRegressor
from farebox.ml.wide_linear import WideLinearRegressor
from farebox.operators.cleaning import fit_fill_values

METRICS = ("rmse", "mae", "r2", "mape")


def penalty_params(kind: str, n: int, label_std: float, alpha: float | None = None,
                   l1_ratio: float = 0.5) -> dict:
    """Spark ``regParam``/``elasticNetParam`` for least squares, ridge, lasso or elastic net.

    ridge: RSS + alpha*|w|^2 (alpha 1.0); lasso: RSS/(2n) + alpha*|w|_1 (alpha 0.1);
    elastic net: RSS/(2n) + alpha*ratio*|w|_1 + alpha*(1-ratio)/2*|w|^2 (alpha 0.1).
    """
    sigma = label_std if label_std and label_std > 0 else 1.0
    if kind == "linear":
        return {"regParam": 0.0, "elasticNetParam": 0.0}
    if kind == "ridge":
        alpha = 1.0 if alpha is None else alpha
        l1, l2 = 0.0, 2.0 * alpha / (2.0 * n)
    elif kind == "lasso":
        l1, l2 = (0.1 if alpha is None else alpha), 0.0
    elif kind == "elastic_net":
        alpha = 0.1 if alpha is None else alpha
        l1, l2 = alpha * l1_ratio, alpha * (1.0 - l1_ratio)
    else:
        raise ValueError(f"unknown penalty kind {kind!r}")
    reg = l1 + l2 * sigma
    return {"regParam": reg, "elasticNetParam": (l1 / reg) if reg > 0 else 0.0}


def linear_estimator(kind: str, n: int, label_std: float, features_col: str = "features",
                     **kw) -> LinearRegression:
    """Least squares with the given penalty.

    With up to 4096 features Spark solves from the normal equations: one
    distributed pass builds the Gram matrix, and the L1 part (if any) is
    optimised locally on it, so convergence to a tight tolerance costs no
    further passes over the data.
    """
    params = penalty_params(kind, n, label_std, **kw)
    return LinearRegression(featuresCol=features_col, labelCol="label", predictionCol="prediction",
                            standardization=False, fitIntercept=True, solver="auto",
                            maxIter=1000, tol=1e-12, **params)


def regression_metrics(pred: DataFrame, train_mean: float | None = None) -> dict:
    """rmse, mae, r2 and mape = 100 * mean(|y - p| / (y + 1e-10)) in one aggregate."""
    y, p = F.col("label"), F.col("prediction")
    row = pred.agg(F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"), F.avg(F.abs(y - p)).alias("mae"),
                   F.sum((y - p) * (y - p)).alias("sse"), F.var_pop(y).alias("vy"), F.count(y).alias("n"),
                   F.avg(F.abs(y - p) / (y + F.lit(1e-10))).alias("mape"),
                   (F.sqrt(F.avg((y - F.lit(train_mean or 0.0)) ** 2))).alias("base_rmse")).first()
    sst = (row["vy"] or 0.0) * row["n"]
    r2 = 1.0 - row["sse"] / sst if sst > 0 else None
    return {"rmse": row["rmse"], "mae": row["mae"], "r2": r2, "mape": 100.0 * row["mape"],
            "mean_rmse": row["base_rmse"]}


def metrics_frame(spark, metrics: dict, model: str | None = None) -> DataFrame:
    rows = [((model,) if model else ()) + (m, None if metrics[m] is None else float(metrics[m]))
            for m in METRICS]
    schema = ("model string, " if model else "") + "metric string, value double"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- full-feature models

def forest_estimator(depth: int = 15, trees: int = 100, seed: int = 42) -> ForestRegressor:
    return ForestRegressor(trees, depth, min_rows=2, seed=seed)


def boosted_estimator(seed: int = 42) -> BoostedRegressor:
    return BoostedRegressor(rounds=100, rate=0.1, depth=3, row_share=0.8, seed=seed)


def prepare_full(train: DataFrame) -> tuple[list, dict]:
    """Feature stages fitted on training rows: weather medians and base-feature scaling."""
    base = FT.base_columns(train)
    fills = fit_fill_values(base, FT.WEATHER, "median")
    filled = base.withColumns({c: F.coalesce(F.col(c), F.lit(fills[c])) for c in FT.WEATHER
                               if fills[c] is not None})
    scaling = FT.fit_scaling(filled, FT.BASE_FEATURES)
    return FT.forest_feature_pipeline(scaling, fills), {"fills": fills, "scaling": scaling}


def fit_full_model(train: DataFrame, estimator) -> PipelineModel:
    """Fit preparation plus ``estimator`` on training rows (label = ridership)."""
    stages, _ = prepare_full(train)
    labelled = train.withColumn("label", F.col("ridership").cast("double"))
    return Pipeline(stages=stages + [estimator]).fit(labelled)


def fit_preparation(train: DataFrame) -> PipelineModel:
    """The feature stages of the tree models alone, fitted on training rows."""
    return Pipeline(stages=prepare_full(train)[0]).fit(train)


def fit_on_same_features(train: DataFrame, estimators: dict) -> dict[str, PipelineModel]:
    """One model per named estimator; the features are prepared once for all of them."""
    stages, _ = prepare_full(train)
    labelled = train.withColumn("label", F.col("ridership").cast("double"))
    preparation = Pipeline(stages=stages).fit(labelled)
    prepared = preparation.transform(labelled).select("features", "label").persist()
    models = {name: PipelineModel(preparation.stages + [estimator.fit(prepared)])
              for name, estimator in estimators.items()}
    prepared.unpersist()
    return models


def label_stats(train: DataFrame) -> tuple[int, float, float]:
    row = train.agg(F.count("ridership").alias("n"), F.avg("ridership").alias("m"),
                    F.stddev_pop("ridership").alias("s")).first()
    return int(row["n"]), float(row["m"] or 0.0), float(row["s"] or 0.0)


def full_estimator(kind: str, n: int, label_std: float):
    if kind == "random_forest":
        return forest_estimator(depth=20)
    if kind == "gradient_boosting":
        return boosted_estimator()
    return WideLinearRegressor(linear_estimator(kind, n, label_std), ridge=float(kind == "ridge"), lasso=0.1 * (kind == "lasso"))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows.withColumn("label", F.col("ridership").cast("double")))


# ---------------------------------------------------------------- base-feature linear models

def linear_base_pipeline(train: DataFrame, kind: str, quadratic: bool = False) -> PipelineModel:
    """Scaled base features (optionally expanded to degree 2) and a penalised least-squares fit."""
    scaling = FT.fit_scaling(FT.base_columns(train), FT.BASE_FEATURES)
    stages = [SQLTransformer(statement=FT.scaling_statement(scaling))]
    if quadratic:
        terms = FT.quadratic_terms(FT.BASE_FEATURES)
        stages.append(SQLTransformer(statement="SELECT *, " + ", ".join(
            f"{expr} AS `t_{i}`" for i, (_, expr) in enumerate(terms)) + " FROM __THIS__"))
        inputs = [f"t_{i}" for i in range(len(terms))]
    else:
        inputs = [f"z_{c}" for c in FT.BASE_FEATURES]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    n, _, sd = label_stats(train)
    stages.append(linear_estimator(kind, n, sd))
    labelled = train.withColumn("label", F.col("ridership").cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def term_names(quadratic: bool) -> list[str]:
    return [t for t, _ in FT.quadratic_terms(FT.BASE_FEATURES)] if quadratic else list(FT.BASE_FEATURES)


def coefficients_frame(spark, model: PipelineModel, quadratic: bool = False) -> DataFrame:
    lr = model.stages[-1]
    rows = [(t, float(c)) for t, c in zip(term_names(quadratic), lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def importance_frame(spark, model: PipelineModel, top_n: int = 20) -> DataFrame:
    """Impurity importances ranked (ties to the earlier feature), top ``top_n``."""
    names = FT.feature_names(model)
    imp = model.stages[-1].featureImportances.toArray()
    ranked = sorted(range(len(imp)), key=lambda i: (-imp[i], i))[:top_n]
    rows = [(k + 1, names[i] if i < len(names) else f"f{i}", float(imp[i])) for k, i in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")

