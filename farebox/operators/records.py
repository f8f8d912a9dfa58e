"""Record-level helpers for the passenger-count feed.

The feed re-delivers some records as identical copies.  Reports count each
``record_id`` once.  Because copies are identical, projecting the columns a
report needs and taking ``distinct()`` keeps exactly one row per record;
Spark plans that as a hash aggregate on the projected columns, shuffling only
them.  (``dropDuplicates`` on the key alone would carry every other column
through ``first()``, which for strings forces a sort-based aggregate.)
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame, columns=None, key: str = "record_id") -> DataFrame:
    """One row per ``key`` with ``columns`` (all columns by default); copies sharing a key are identical."""
    if columns is None:
        # whole rows meet by key first: hardly any are copies, so a table of them before the shuffle only costs memory
        return df.repartition(key).distinct()
    cols = [key] + [c for c in columns if c != key]
    return df.select(*cols).distinct()


def filter_trips(df: DataFrame, route=None, start=None, end=None,
                 date_col: str = "service_date", route_col: str = "route_id") -> DataFrame:
    """Keep rows of a route (or list of routes) inside a date window.

    Both bounds are inclusive instants compared with the date column, so a
    bare end date means its midnight.  ``None`` or an empty list means no
    filter on that side.
    """
    if route is not None and not (isinstance(route, (list, tuple, set)) and not route):
        if isinstance(route, str):
            df = df.filter(F.col(route_col) == F.lit(route))
        else:
            df = df.filter(F.col(route_col).isin(list(route)))
    if start is not None:
        df = df.filter(F.col(date_col) >= F.lit(str(start)).cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(F.col(date_col) <= F.lit(str(end)).cast("timestamp_ntz"))
    return df


def drop_missing_keys(df: DataFrame, keys: Iterable[str] = ("route_id", "stop_id")) -> DataFrame:
    """Drop rows null in any of ``keys``."""
    return df.na.drop(subset=list(keys))


def top_keys(df: DataFrame, key: str | list[str], n: int, by=None,
             ascending: bool = False) -> DataFrame:
    """The ``n`` keys with the largest (or smallest) aggregate ``by``.

    ``by`` is an aggregate column (default: row count).  Ties go to the
    smaller key.  Returns at most ``n`` rows, so the result can be broadcast.
    """
    keys = [key] if isinstance(key, str) else list(key)
    agg = (by if by is not None else F.count(F.lit(1))).alias("_rank_value")
    ranked = (df.filter(F.col(keys[0]).isNotNull())
              .groupBy(*keys).agg(agg))
    order = F.col("_rank_value").asc() if ascending else F.col("_rank_value").desc()
    return ranked.orderBy(order, *[F.col(k).asc() for k in keys]).limit(n).select(*keys)


def keep_top_groups(df: DataFrame, key: str | list[str], n: int, by=None) -> DataFrame:
    """Rows of ``df`` whose key is among the top ``n`` groups (semi join).

    The top-key table holds at most ``n`` rows, so it is broadcast.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(F.broadcast(top_keys(df, keys, n, by)), keys, "left_semi")
