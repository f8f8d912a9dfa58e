"""Model inputs for ridership forecasting.

Base features are the calendar, weather and remote-work columns of the
cleaned trip table.  Fitted values (training medians, means and standard
deviations) enter the model as literals of a ``SQLTransformer`` stage, so
the whole preparation is part of the saved ``PipelineModel`` and new data
is scored with exactly the training-time values.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_FEATURES = ["service_month", "service_day", "service_dayofweek", "service_is_weekend",
                 "temperature", "precipitation", "is_holiday", "remote_work_percent"]
BOOL_FEATURES = ("service_is_weekend", "is_holiday")
WEATHER = ("temperature", "precipitation")


def base_columns(df: DataFrame) -> DataFrame:
    """The eight base features as doubles (flags as 0/1), nulls kept."""
    return df.withColumns({f: F.col(f).cast("int").cast("double") if f in BOOL_FEATURES
                           else F.col(f).cast("double") for f in BASE_FEATURES})


def fit_scaling(train: DataFrame, columns) -> dict:
    """Training mean and population standard deviation per column (std 0 becomes 1)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = train.agg(*aggs).first()
    out = {}
    for c in columns:
        m, s = row[f"{c}__m"] or 0.0, row[f"{c}__s"]
        out[c] = (float(m), float(s) if s else 1.0)
    return out


def _lit(v: float) -> str:
    return repr(float(v))


def scaling_statement(scaling: dict, fills: dict | None = None, prefix: str = "z_") -> str:
    """SQL that adds ``<prefix><col> = (coalesce(col, fill) - mean) / std`` for each column.

    A missing value without a fill counts as the training mean, when fitting and when scoring.
    """
    fills = fills or {}
    parts = []
    for c, (m, s) in scaling.items():
        src = f"CAST({c} AS DOUBLE)"
        if c in BOOL_FEATURES:
            src = f"CAST(CAST({c} AS INT) AS DOUBLE)"
        src = f"coalesce({src}, {_lit(m if fills.get(c) is None else fills[c])})"
        parts.append(f"({src} - {_lit(m)}) / {_lit(s)} AS {prefix}{c}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def quadratic_terms(names) -> list[tuple[str, str]]:
    """Degree-2 terms without a constant: each a, then for each a its square and products a*b (a before b).

    Returned as (term name, SQL expression over ``z_`` columns), in the
    order: a, a^2 for each feature, then every product a*b.
    """
    names = list(names)
    terms = [(n, f"z_{n}") for n in names]
    terms += [(f"{n}^2", f"z_{n} * z_{n}") for n in names]
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            terms.append((f"{a}*{b}", f"z_{a} * z_{b}"))
    return terms


def indicator_stages(columns=("route_id", "stop_id")):
    """Sorted-level indexers and one-hot encoders; unseen and null levels encode as all zeros.

    The indexers give those levels the last position, which the encoders drop.
    """
    idx = StringIndexer(inputCols=list(columns), outputCols=[f"{c}_index" for c in columns],
                        stringOrderType="alphabetAsc", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_index" for c in columns],
                        outputCols=[f"{c}_vec" for c in columns], dropLast=True, handleInvalid="error")
    return [idx, enc]


def forest_feature_pipeline(scaling: dict, fills: dict) -> list:
    """Stages turning a cleaned trip row into ``features``: scaled base features plus indicators."""
    stages = [SQLTransformer(statement=scaling_statement(scaling, fills))]
    stages += indicator_stages()
    stages.append(VectorAssembler(inputCols=[f"z_{c}" for c in BASE_FEATURES] + ["route_id_vec", "stop_id_vec"],
                                  outputCol="features", handleInvalid="keep"))
    return stages


def feature_names(model) -> list[str]:
    """Base names then 'route_<id>' and 'stop_<id>' per indicator, from a fitted pipeline."""
    from pyspark.ml.feature import StringIndexerModel
    names = list(BASE_FEATURES)
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            for col, labels in zip(stage.getInputCols(), stage.labelsArray):
                prefix = "route" if col == "route_id" else "stop"
                names += [f"{prefix}_{v}" for v in labels]
    return names


def fit_level_indexer(df: DataFrame):
    """Sorted-level indexer for route_id and stop_id, fitted on ``df`` (the kept level lists)."""
    return StringIndexer(inputCols=["route_id", "stop_id"], outputCols=["route_index", "stop_index"],
                         stringOrderType="alphabetAsc", handleInvalid="keep").fit(df)


def feature_table(cleaned: DataFrame, indexer) -> DataFrame:
    """Per cleaned record: unscaled base features, route and stop positions, label."""
    df = indexer.transform(base_columns(cleaned))
    n_routes, n_stops = (len(x) for x in indexer.labelsArray)
    return df.select("record_id", F.array(*[F.col(c) for c in BASE_FEATURES]).alias("base_features"),
                     F.when(F.col("route_index") < n_routes, F.col("route_index").cast("int")).alias("route_index"),
                     F.when(F.col("stop_index") < n_stops, F.col("stop_index").cast("int")).alias("stop_index"),
                     F.col("ridership").cast("double").alias("label"))
