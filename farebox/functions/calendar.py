"""Calendar and clock features of a timestamp column.

Day of week counts Monday as 0 (``weekday``), weekends are days 5 and 6, and
weeks are ISO-8601 weeks with the ISO year they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_FEATURES = ("year", "month", "day", "dayofweek", "hour", "minute", "quarter",
                "is_weekend", "is_month_start", "is_month_end", "week", "week_year")
DEFAULT_FEATURES = ("year", "month", "day", "dayofweek", "hour", "is_weekend")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_week(col) -> Column:
    return F.weekofyear(_c(col))


def iso_year(col) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _c(col))


def day_of_week(col) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(_c(col))


def is_weekend(col) -> Column:
    return F.weekday(_c(col)) >= 5


def iso_week_label(col) -> Column:
    """'YYYY-Www' from the ISO year and zero-padded ISO week."""
    return F.format_string("%04d-W%02d", iso_year(col), iso_week(col))


def feature(name: str, col) -> Column:
    c = _c(col)
    exprs = {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "dayofweek": day_of_week(c),
        "hour": F.hour(c),
        "minute": F.minute(c),
        "quarter": F.quarter(c),
        "is_weekend": is_weekend(c),
        "is_month_start": F.dayofmonth(c) == 1,
        "is_month_end": F.to_date(c) == F.last_day(c),
        "week": iso_week(c),
        "week_year": iso_year(c),
    }
    if name not in exprs:
        raise ValueError(f"unknown time feature {name!r}; known: {ALL_FEATURES}")
    return exprs[name]


def add_time_features(df: DataFrame, column: str, features=DEFAULT_FEATURES,
                      prefix: str | None = None) -> DataFrame:
    """Add ``<prefix>_<feature>`` columns in one projection."""
    prefix = column if prefix is None else prefix
    sep = "_" if prefix else ""
    return df.withColumns({f"{prefix}{sep}{f}": feature(f, column) for f in features})
