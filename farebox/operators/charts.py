"""Statistics behind charts: group means, histograms, densities, ECDFs, correlations.

Each function returns the table a chart would draw.  Heavy inputs are first
reduced to distinct values with counts (a partial aggregate), so kernel
densities, ECDFs and rank correlations work on weighted distinct values.
The number of distinct values of a measurement stored at fixed precision
does not grow with the row count.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import checkpoint_root


def group_means(df: DataFrame, keys, value: str) -> DataFrame:
    """Mean, count and standard error (sample std / sqrt(n), null below 2) per group."""
    v = F.col(value)
    return (df.groupBy(*keys)
            .agg(F.avg(v).alias("mean"), F.count(v).alias("n"), F.stddev_samp(v).alias("_sd"))
            .withColumn("std_error", F.when(F.col("n") >= 2, F.col("_sd") / F.sqrt("n")))
            .drop("_sd"))


def histogram(df: DataFrame, group_col: str, value: str, bins: int = 30) -> DataFrame:
    """Equal-width bins shared by all groups; per-group counts and densities, all bins kept.

    Bins span the min and max over all groups; the maximum lands in the last
    bin; a zero-width range puts everything in bin 0 with width 1.
    """
    vals = df.filter(F.col(value).isNotNull() & F.col(group_col).isNotNull())
    b = vals.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if b["lo"] is None:
        return None
    lo, hi = float(b["lo"]), float(b["hi"])
    width = (hi - lo) / bins if hi > lo else 1.0
    idx = F.least(F.floor((F.col(value) - lo) / width), F.lit(bins - 1)).cast("int")
    counts = vals.withColumn("bin", idx).groupBy(group_col, "bin").agg(F.count(F.lit(1)).alias("count"))
    totals = vals.groupBy(group_col).agg(F.count(F.lit(1)).alias("_total"))
    dense = totals.select(group_col, "_total", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (dense.join(counts, [group_col, "bin"], "left")
            .select(group_col, F.col("bin").cast("int"),
                    (F.lit(lo) + F.col("bin") * width).alias("bin_start"),
                    F.coalesce("count", F.lit(0)).alias("count"),
                    (F.coalesce("count", F.lit(0)) / (F.col("_total") * width)).alias("density")))


def kde_curves(df: DataFrame, group_col: str, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid, Scott bandwidth s * n^(-1/5).

    Values are reduced to (group, value, weight) first; each distinct value
    is then expanded over the group's grid and the kernel sums are a
    partial aggregate per (group, point).
    """
    vals = df.filter(F.col(value).isNotNull() & F.col(group_col).isNotNull())
    weighted = vals.groupBy(group_col, value).agg(F.count(F.lit(1)).alias("_w"))
    stats = (vals.groupBy(group_col)
             .agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_s"),
                  F.min(value).alias("_lo"), F.max(value).alias("_hi"))
             .filter((F.col("_n") >= 2) & (F.col("_s") > 0))
             .withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2)))
             .withColumn("_a", F.col("_lo") - 3 * F.col("_h"))
             .withColumn("_step", (F.col("_hi") + 3 * F.col("_h") - F.col("_a")) / (points - 1)))
    grid = stats.select(group_col, "_n", "_h", "_a", "_step",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = grid.withColumn("x", F.col("_a") + F.col("point") * F.col("_step"))
    norm = math.sqrt(2 * math.pi)
    z = (F.col("x") - F.col(value)) / F.col("_h")
    return (grid.join(weighted, group_col)
            .groupBy(group_col, "point", "x", "_n", "_h")
            .agg(F.sum(F.col("_w") * F.exp(-z * z / 2)).alias("_k"))
            .select(group_col, F.col("point").cast("int"), "x",
                    (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(norm))).alias("density")))


def ecdf(df: DataFrame, group_col: str, value: str) -> DataFrame:
    """Per group and distinct value: its count and the share of values at or below it."""
    counts = (df.filter(F.col(value).isNotNull() & F.col(group_col).isNotNull())
              .groupBy(group_col, value).agg(F.count(F.lit(1)).alias("count_at_value")))
    upto = Window.partitionBy(group_col).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group_col)
    return counts.withColumn("cumulative_share",
                             F.sum("count_at_value").over(upto) / F.sum("count_at_value").over(whole))


# ------------------------------------------------------------------ correlations

def _pairs(columns):
    return [(a, b) for a, b in combinations_with_replacement(columns, 2)]


def pearson_matrix(df: DataFrame, columns) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair; one aggregate pass."""
    columns = list(columns)
    aggs = []
    for i, (a, b) in enumerate(_pairs(columns)):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_sxy(y, x).alias(f"sxy{i}"),
                 F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, (a, b) in enumerate(_pairs(columns)):
        n, sxy, sxx, syy = row[f"n{i}"], row[f"sxy{i}"], row[f"sxx{i}"], row[f"syy{i}"]
        coef = None
        if n and n >= 2 and sxx and syy and sxx > 0 and syy > 0:
            coef = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
        out.append((a, b, coef, int(n or 0)))
        if a != b:
            out.append((b, a, coef, int(n or 0)))
    return _matrix_frame(df.sparkSession, out, columns)


def _matrix_frame(spark, rows, columns):
    order = {c: i for i, c in enumerate(columns)}
    rows = sorted(rows, key=lambda r: (order[r[0]], order[r[1]]))
    return spark.createDataFrame(rows, "col_a string, col_b string, coefficient double, n_pairs bigint")


def pair_cells(df: DataFrame, columns) -> DataFrame:
    """Long form of all column pairs: (pair, a, b, w) over rows where both are non-null.

    Identical (pair, a, b) cells collapse to one weighted row.
    """
    columns = list(columns)
    structs = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                      F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("a"),
                               F.col(b).cast("double").alias("b")))
               for i, (a, b) in enumerate(_pairs(columns))]
    exploded = df.select(F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("c"))
    return (exploded.groupBy(F.col("c.pair").alias("pair"), F.col("c.a").alias("a"), F.col("c.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("w")))


def _mid_ranks(cells: DataFrame, side: str) -> DataFrame:
    """Average rank of each distinct value on one side, within each pair."""
    counts = cells.groupBy("pair", side).agg(F.sum("w").alias("_c"))
    upto = Window.partitionBy("pair").orderBy(side).rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("pair", side, (F.sum("_c").over(upto) - (F.col("_c") - 1) / 2.0)
                         .alias(f"r{side}"))


def spearman_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson correlation of average ranks, ranked within each pair's complete rows."""
    columns = list(columns)
    cells = pair_cells(df, columns)
    ranked = cells.join(_mid_ranks(cells, "a"), ["pair", "a"]).join(_mid_ranks(cells, "b"), ["pair", "b"])
    n = F.sum("w")
    stats = (ranked.groupBy("pair")
             .agg(n.alias("n"), F.sum(F.col("w") * F.col("ra") * F.col("rb")).alias("sab"),
                  F.sum(F.col("w") * F.col("ra") * F.col("ra")).alias("saa"),
                  F.sum(F.col("w") * F.col("rb") * F.col("rb")).alias("sbb")).collect())
    by_pair = {r["pair"]: r for r in stats}
    out = []
    for i, (a, b) in enumerate(_pairs(columns)):
        r = by_pair.get(i)
        n_pairs = int(r["n"]) if r else 0
        coef = None
        if r and n_pairs >= 2:
            mean = (n_pairs + 1) / 2.0
            cov = r["sab"] - n_pairs * mean * mean
            va = r["saa"] - n_pairs * mean * mean
            vb = r["sbb"] - n_pairs * mean * mean
            if va > 1e-9 * n_pairs and vb > 1e-9 * n_pairs:
                coef = max(-1.0, min(1.0, cov / math.sqrt(va * vb)))
        out.append((a, b, coef, n_pairs))
        if a != b:
            out.append((b, a, coef, n_pairs))
    return _matrix_frame(df.sparkSession, out, columns)


def concordance(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> float:
    """Concordant minus discordant pairs among weighted points; pairs tied on either side count as neither.

    Points are sorted by ``a``.  Going down the bits of the ranks of ``b``, points that agree in all higher
    bits form a group; in it, each pair that differs in this bit is decided, so running sums of the weights
    settle every pair once.
    """
    order = np.argsort(a, kind="stable")
    a = np.unique(a[order], return_inverse=True)[1]
    rank = np.unique(b[order], return_inverse=True)[1]
    weight = weight[order].astype(np.float64)
    total = 0.0
    for bit in reversed(range(int(rank.max(initial=0)).bit_length())):
        group, high = rank >> (bit + 1), (rank >> bit) & 1 == 1
        order = np.argsort(group, kind="stable")
        group, tie, high, w = group[order], a[order], high[order], weight[order]
        new_group = np.diff(group, prepend=-1) != 0
        first = np.flatnonzero(new_group | (np.diff(tie, prepend=-1) != 0))
        block = np.repeat(first, np.diff(first, append=len(w)))
        start = np.repeat(np.flatnonzero(new_group), np.diff(np.flatnonzero(new_group), append=len(w)))
        for side, sign in ((high, 1), (~high, -1)):  # earlier points on the other side of the bit
            before = np.concatenate([[0.0], np.cumsum(np.where(side, 0.0, w))])
            total += sign * float((np.where(side, w, 0.0) * (before[block] - before[start])).sum())
    return total


#: The square root of a column pair's cells over this is its number of ranges.
RANGE_FACTOR = 64


def _value_ranges(cells: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each column pair, the values that divide its cells into ranges, on either side.

    Their number grows with the square root of the number of cells, so that both the ranges and the table
    of all pairs of ranges stay small against the cells.
    """
    most = cells.groupBy("pair").count().agg(F.max("count")).first()[0] or 0
    number = math.ceil(math.sqrt(most) / RANGE_FACTOR)
    shares = [i / number for i in range(1, number)]
    if not shares:
        return {}
    limits = [F.percentile_approx(side, shares, 20 * number) for side in "ab"]
    return {pair: (np.unique(a), np.unique(b)) for pair, a, b in cells.groupBy("pair").agg(*limits).collect()}


def _ranges(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Range of each value in ascending order; each limit is a range of its own, with an odd number."""
    return np.searchsorted(limits, values, "left") + np.searchsorted(limits, values, "right")


def concordances(cells: DataFrame) -> DataFrame:
    """pair and ``s``, the concordant minus discordant pairs of its weighted points (pair, a, b, w).

    Both columns are cut into value ranges.  Points in different ranges on both sides are compared through
    the ranges' totals, the others exactly within their range of either column; those that share both
    ranges are then counted twice, and once taken off.  So no task holds all points of a column pair, and a
    range of one value, which may be of any size, holds ties only and is left out.
    """
    limits = _value_ranges(cells)
    none = np.zeros(0), np.zeros(0)

    def ranged(batches):
        for batch in batches:
            for pair, rows in batch.groupby("pair"):
                a, b = limits.get(pair, none)
                yield rows.assign(ra=_ranges(rows["a"].to_numpy(), a), rb=_ranges(rows["b"].to_numpy(), b))

    rows = cells.mapInPandas(ranged, "pair int, a double, b double, w long, ra long, rb long")
    none_ = F.lit(-1).cast("long")
    several = {side: F.col(f"r{side}") % 2 == 0 for side in "ab"}
    kind = lambda sign, ra, rb: F.struct(F.lit(sign).alias("sign"), ra.alias("ra"), rb.alias("rb"))
    uses = F.array(F.when(several["a"], kind(1, F.col("ra"), none_)), F.when(several["b"], kind(1, none_, F.col("rb"))),
                   F.when(several["a"] & several["b"], kind(-1, F.col("ra"), F.col("rb"))))
    within = rows.select("pair", F.explode(F.array_compact(uses)).alias("use"), "a", "b", "w").select("pair", "use.*", "a", "b", "w")
    between = rows.groupBy("pair", "ra", "rb").agg(F.sum("w").alias("w")).select(
        "pair", F.lit(1).alias("sign"), none_.alias("_ra"), none_.alias("_rb"), F.col("ra").cast("double"), F.col("rb").cast("double"), "w")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        s = rows["sign"].iloc[0] * concordance(rows["a"].to_numpy(), rows["b"].to_numpy(), rows["w"].to_numpy())
        return pd.DataFrame({"pair": [rows["pair"].iloc[0]], "s": [s]})

    parts = within.union(between).groupBy("pair", "sign", "ra", "rb").applyInPandas(count, "pair int, s double")
    return parts.groupBy("pair").agg(F.sum("s").alias("s"))


def _tied(cells: DataFrame, side: str) -> DataFrame:
    """pair, its number of rows, and the pairs of rows that are tied on one side."""
    w = F.col("w").cast("double")
    return cells.groupBy("pair", side).agg(F.sum("w").alias("w")).groupBy("pair").agg(
        F.sum("w").alias("n"), F.sum(w * (w - 1) / 2).alias(f"t{side}"))


def kendall_matrix(df: DataFrame, columns) -> DataFrame:
    """Kendall tau-b for every ordered pair of columns."""
    columns = list(columns)
    checkpoint_root(df.sparkSession)
    cells = pair_cells(df, columns).checkpoint()
    stats = concordances(cells).join(_tied(cells, "a"), "pair").join(_tied(cells, "b").drop("n"), "pair")
    stats = {r["pair"]: r for r in stats.collect()}
    out = []
    for i, (a, b) in enumerate(_pairs(columns)):
        r = stats.get(i)
        n_pairs = int(r["n"]) if r else 0
        coef = None
        if r and n_pairs >= 2:
            n0 = n_pairs * (n_pairs - 1) / 2.0
            left, right = n0 - r["ta"], n0 - r["tb"]
            if left > 0 and right > 0:
                coef = max(-1.0, min(1.0, r["s"] / (math.sqrt(left) * math.sqrt(right))))
        out.append((a, b, coef, n_pairs))
        if a != b:
            out.append((b, a, coef, n_pairs))
    return _matrix_frame(df.sparkSession, out, columns)


def regression_line(df: DataFrame, y: str, x: str) -> DataFrame:
    """Least-squares slope and intercept of y on x over rows with both values, and n."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    stats = df.agg(F.regr_count(ys, xs).alias("n"), F.regr_sxy(ys, xs).alias("sxy"),
                   F.regr_sxx(ys, xs).alias("sxx"), F.regr_avgx(ys, xs).alias("mx"),
                   F.regr_avgy(ys, xs).alias("my"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    return stats.select(slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
                        F.col("n").cast("bigint").alias("n"))



def heatmap_wide(df: DataFrame, row_col: str, col_col: str, value: str, levels=None) -> DataFrame:
    """Mean of ``value`` with ``row_col`` down and one column per ``col_col`` level across."""
    grouped = df.filter(F.col(row_col).isNotNull() & F.col(col_col).isNotNull()).groupBy(row_col)
    pivoted = grouped.pivot(col_col, list(levels)) if levels is not None else grouped.pivot(col_col)
    return pivoted.agg(F.avg(value))
