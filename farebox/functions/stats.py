"""Aggregate expressions shared by the ridership and delay reports.

``summary_aggs`` gives the five statistics every report carries: the sum (0
when there are no values), mean, exact median (mean of the two middle values
for even counts), sample standard deviation (null below two values) and the
count of non-null values.  All are partial aggregates, so Spark combines them
map-side before the shuffle; the exact median keeps a value-to-count map per
group, which stays small for count data like ridership.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAT_NAMES = ("sum", "mean", "median", "std", "count")


def summary_aggs(col: str, prefix: str | None = None, stats=STAT_NAMES,
                 names: dict[str, str] | None = None) -> list[Column]:
    """Aggregates ``<prefix>_sum, _mean, _median, _std, _count`` of ``col``."""
    prefix = col if prefix is None else prefix
    names = names or {}
    c = F.col(col)
    exprs = {
        "sum": F.coalesce(F.sum(c), F.lit(0)),
        "mean": F.avg(c),
        "median": F.median(c).cast("double"),
        "std": F.stddev_samp(c),
        "count": F.count(c),
        "min": F.min(c),
        "max": F.max(c),
    }
    return [exprs[s].alias(names.get(s, f"{prefix}_{s}")) for s in stats]


def utilization(ridership_sum: str = "ridership_sum",
                capacity_sum: str = "capacity_sum") -> Column:
    """ridership_sum / capacity_sum, null when the capacity total is 0."""
    return F.try_divide(F.col(ridership_sum).cast("double"),
                        F.nullif(F.col(capacity_sum), F.lit(0)).cast("double"))
