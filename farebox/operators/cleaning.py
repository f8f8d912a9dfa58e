"""Cleaning operators for trip tables: fills, outliers, encodings, column names.

Operators that learn values from the data are split into ``fit_*`` (one
aggregate pass returning a small dict) and ``apply_*`` (a projection with the
fitted values as literals), so values learned on training data can be reused
on new data.  Only one row of scalars per fit reaches the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import calendar
from farebox.functions.clock import clock_seconds
from farebox.operators.ordering import global_rank


# ---------------------------------------------------------------- fills

def fit_fill_values(df: DataFrame, columns, strategy: str = "median") -> dict:
    """Fill value per column: 'mean', 'median' (exact, interpolated) or 'mode'.

    Mean and median give a double; mode gives the most frequent value,
    smallest on ties, found with a distributed count per value.  Columns
    without any non-null value map to None.
    """
    columns = list(columns)
    if not columns:
        return {}
    if strategy == "mode":
        return {c: most_frequent(df, c) for c in columns}
    if strategy not in ("mean", "median"):
        raise ValueError(f"strategy must be mean, median or mode, got {strategy!r}")
    agg = F.avg if strategy == "mean" else (lambda c: F.median(c))
    row = df.agg(*[agg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in columns}


def most_frequent(df: DataFrame, col: str):
    """The most frequent non-null value of ``col``, smallest on ties."""
    row = (df.filter(F.col(col).isNotNull()).groupBy(col).count()
           .orderBy(F.desc("count"), F.asc(col)).limit(1).first())
    return None if row is None else row[0]


def apply_fill(df: DataFrame, values: dict, as_double: bool = True) -> DataFrame:
    """Replace nulls with the fitted values (numeric columns become doubles)."""
    exprs = {}
    for c, v in values.items():
        col = F.col(c).cast("double") if as_double and isinstance(v, float) else F.col(c)
        exprs[c] = col if v is None else F.coalesce(col, F.lit(v))
    return df.withColumns(exprs)


# ---------------------------------------------------------------- outliers

def fit_moments(df: DataFrame, columns) -> dict:
    """Mean and sample standard deviation of each column, in one pass."""
    columns = list(columns)
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in columns}


def zscore_exceeds(col: str, mean, std, threshold: float) -> Column:
    """|x - mean| / std > threshold; false for null x or a constant column."""
    if mean is None or std is None or std == 0 or std != std:
        return F.lit(False)
    return F.coalesce(F.abs(F.col(col) - F.lit(mean)) / F.lit(std) > threshold, F.lit(False))


def zscore_flags(df: DataFrame, columns, threshold: float = 3.0, moments: dict | None = None) -> DataFrame:
    """Add ``is_outlier`` and ``outlier_columns`` (names in column order)."""
    columns = list(columns)
    moments = moments or fit_moments(df, columns)
    hits = [F.when(zscore_exceeds(c, *moments[c], threshold), F.lit(c)) for c in columns]
    names = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return df.withColumn("outlier_columns", names).withColumn(
        "is_outlier", F.size("outlier_columns") > 0)


def fit_quartiles(df: DataFrame, columns) -> dict:
    """Exact 25% and 75% quantiles (linear interpolation) per column."""
    columns = list(columns)
    row = df.agg(*[F.percentile(c, F.array(F.lit(0.25), F.lit(0.75))).alias(c)
                   for c in columns]).first()
    return {c: (tuple(row[c]) if row[c] is not None else (None, None)) for c in columns}


def iqr_flags(df: DataFrame, columns, multiplier: float = 3.0, quartiles: dict | None = None) -> DataFrame:
    """Add ``<col>_outlier`` for values strictly outside [q1 - t*iqr, q3 + t*iqr] and ``is_outlier``."""
    columns = list(columns)
    quartiles = quartiles or fit_quartiles(df, columns)
    flags = {}
    for c in columns:
        q1, q3 = quartiles[c]
        if q1 is None or q3 is None or q3 - q1 == 0:
            flags[f"{c}_outlier"] = F.lit(False)
            continue
        iqr = q3 - q1
        lo, hi = q1 - multiplier * iqr, q3 + multiplier * iqr
        flags[f"{c}_outlier"] = F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))
    df = df.withColumns(flags)
    any_flag = F.lit(False)
    for name in flags:
        any_flag = any_flag | F.col(name)
    return df.withColumn("is_outlier", any_flag)


def replace_outliers(df: DataFrame, columns, threshold: float = 3.0,
                     replacement: dict | None = None, moments: dict | None = None) -> DataFrame:
    """Replace values whose z-score exceeds ``threshold`` with the column median.

    One pass: the statistics include the outliers themselves.
    """
    columns = list(columns)
    moments = moments or fit_moments(df, columns)
    replacement = replacement or fit_fill_values(df, columns, "median")
    exprs = {}
    for c in columns:
        mean, std = moments[c]
        exprs[c] = F.when(zscore_exceeds(c, mean, std, threshold),
                          F.lit(replacement[c])).otherwise(F.col(c).cast("double"))
    return df.withColumns(exprs)


def fill_and_tame(df: DataFrame, columns, threshold: float = 3.0) -> DataFrame:
    """Median-fill the columns, then replace z-score outliers of the filled columns with the median."""
    columns = list(columns)
    medians = fit_fill_values(df, columns, "median")
    filled = apply_fill(df, medians)
    return replace_outliers(filled, columns, threshold, medians)


# ---------------------------------------------------------------- encodings

def fit_levels(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values of ``col`` (code-point order for strings).

    The list becomes part of the projection: every encoded row is as wide as it.
    For columns with very many levels use ``first_seen_codes`` instead.
    """
    return [r[0] for r in df.filter(F.col(col).isNotNull()).select(col).distinct().orderBy(col).collect()]


def level_index(col: str, levels: list) -> Column:
    """0-based position of the value in ``levels``; null when absent or null."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col))
    return F.when(pos > 0, (pos - 1).cast("int"))


def one_hot_array(col: str, levels: list) -> Column:
    """0/1 array over ``levels`` with 1 at the value's position; all zeros for null or unseen."""
    k = len(levels)
    if k == 0:
        return F.array().cast("array<int>")
    pos = F.coalesce(F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col)), F.lit(0))
    # each row's array is a piece of one constant row of zeros with a 1 in its middle; past the 1 there are k zeros
    zeros = F.array_repeat(F.lit(0), k)
    return F.slice(F.concat(zeros, F.array(F.lit(1)), zeros), F.when(pos > 0, k + 2 - pos).otherwise(F.lit(1)).cast("int"), F.lit(k))


def one_hot_columns(df: DataFrame, col: str, levels: list | None = None,
                    drop_first: bool = False) -> DataFrame:
    """Wide one-hot encoding: one boolean ``<col>_<level>`` per level; the source column is dropped."""
    levels = levels if levels is not None else fit_levels(df, col)
    kept = levels[1:] if drop_first else levels
    df = df.withColumns({f"{col}_{v}": F.col(col).eqNullSafe(F.lit(v)) for v in kept})
    return df.drop(col)


def first_seen_codes(df: DataFrame, col: str, order_cols=("recorded_at", "record_id")) -> DataFrame:
    """0-based code per level in order of first appearance in the feed.

    The per-level minimum is a distributed aggregate; only the table of
    distinct levels is ranked, by the range-partitioned global rank.
    The first appearances are unique, since a record has one level.
    """
    order_cols = list(order_cols)
    first = (df.filter(F.col(col).isNotNull()).groupBy(col)
             .agg(F.min(F.struct(*order_cols)).alias("_first")))
    keys = first.select(col, "_first", *[F.col(f"_first.{c}").alias(f"_o{i}")
                                         for i, c in enumerate(order_cols)])
    ranked = (global_rank(keys, [f"_o{i}" for i in range(len(order_cols))], "_pos")
              .withColumn("route_code", F.col("_pos").cast("int")))
    return ranked.select(col, "route_code", F.col(f"_first.{order_cols[0]}").alias("first_seen_at"))


# ---------------------------------------------------------------- column names

_SEPARATORS = re.compile(r"[ \-./\\]")


def clean_column_name(name: str) -> str:
    """Lower-case; space, '-', '.', '/' and backslash become '_'; parentheses are deleted."""
    return _SEPARATORS.sub("_", name.lower()).replace("(", "").replace(")", "")


def clean_column_names(names) -> list[str]:
    """Cleaned names in order; two names cleaning to the same name is an error."""
    cleaned = [clean_column_name(n) for n in names]
    seen = {}
    for orig, new in zip(names, cleaned):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {orig!r} both clean to {new!r}")
        seen[new] = orig
    return cleaned


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its clean snake-case name; row values are untouched."""
    return df.toDF(*clean_column_names(df.columns))


# ---------------------------------------------------------------- trip processing

TRIP_NUMERIC = ("ridership", "capacity", "delay")


def parse_clock_columns(df: DataFrame, columns=("departure_time", "arrival_time")) -> DataFrame:
    """Replace GTFS clock-time text columns with ``<name>_seconds`` (bigint)."""
    for c in columns:
        if c in df.columns:
            df = df.withColumn(c.replace("_time", "_seconds"), clock_seconds(c)).drop(c)
    return df


def process_trips(df: DataFrame, key_columns=("route_id", "stop_id"), numeric=TRIP_NUMERIC,
                  categorical=("trip_id",), threshold: float = 3.0,
                  date_col: str = "service_date",
                  features=("year", "month", "day", "dayofweek", "quarter", "is_weekend")) -> DataFrame:
    """Clean a deduplicated trip table.

    Parse clock times, drop rows without keys, fill numeric gaps with the
    exact median and categorical gaps with the mode, replace z-score outliers
    of the filled numerics with the median, and add calendar features.
    Each fit is one aggregate pass over the kept rows.
    """
    df = parse_clock_columns(df)
    df = df.na.drop(subset=list(key_columns))
    # The fits below are separate aggregate passes; callers persist the input so
    # that each pass reads it once instead of re-running the deduplication.
    medians = fit_fill_values(df, numeric, "median")
    modes = fit_fill_values(df, categorical, "mode")
    df = apply_fill(df, medians)
    df = apply_fill(df, modes, as_double=False)
    moments = fit_moments(df, numeric)
    df = replace_outliers(df, numeric, threshold, medians, moments)
    prefix = date_col.replace("_date", "")
    return calendar.add_time_features(df, date_col, features, prefix=prefix)


def column_name_report(df: DataFrame) -> DataFrame:
    """One row per column: position, original name and clean name (collisions raise)."""
    cleaned = clean_column_names(df.columns)
    rows = [(i, orig, new) for i, (orig, new) in enumerate(zip(df.columns, cleaned))]
    return df.sparkSession.createDataFrame(
        rows, "position int, original_name string, clean_name string")


def parse_datetime_columns(df: DataFrame, columns, fmt: str | None = None) -> DataFrame:
    """Parse text columns to timestamp_ntz, per row; values that do not parse become null.

    ``fmt`` is a Spark datetime pattern (e.g. ``dd/MM/yyyy``); without it the
    ISO forms Spark casts from are accepted.
    """
    exprs = {}
    for c in columns:
        if c not in df.columns:
            continue
        if fmt is None:
            exprs[c] = F.col(c).cast("string").try_cast("timestamp_ntz")
        else:
            exprs[c] = F.try_to_timestamp(F.col(c).cast("string"), F.lit(fmt)).cast("timestamp_ntz")
    return df.withColumns(exprs)


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls with given literals per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if c in df.columns})


def label_encode(df: DataFrame, col: str, order_cols=("recorded_at", "record_id")) -> DataFrame:
    """Add ``<col>_encoded``: 0-based code of the value in first-seen order; null stays null.

    The code table holds one row per distinct value and is joined back.
    """
    codes = first_seen_codes(df, col, order_cols).select(col, F.col("route_code").alias(f"{col}_encoded"))
    return df.join(codes, col, "left")


def encode_categorical_features(df: DataFrame, drop_first: bool = True) -> DataFrame:
    """One-hot encode every string column whose name does not end in ``_id``.

    Levels are fitted per column (sorted); with ``drop_first``
    the first level gets no column.
    """
    from pyspark.sql import types as T
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and not f.name.endswith("_id")]
    for c in cols:
        df = one_hot_columns(df, c, fit_levels(df, c), drop_first)
    return df
