"""Chart-data jobs against SQL, NumPy/pandas correlations and a brute-force Kendall tau."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from farebox.operators import charts as CH
from farebox.plans import chart_reports as P
from tests.helpers import assert_same, duck

CASES = [
    (P.weekday_mean_ridership_top_routes, P.WEEKDAY_MEAN_RIDERSHIP_TOP_ROUTES_SQL),
    (P.route_hour_heatmap, P.ROUTE_HOUR_HEATMAP_SQL),
    (P.ridership_histogram_by_route, P.RIDERSHIP_HISTOGRAM_BY_ROUTE_SQL),
    (P.delay_density_curves, P.DELAY_DENSITY_CURVES_SQL),
    (P.delay_ecdf_by_route, P.DELAY_ECDF_BY_ROUTE_SQL),
    (P.ridership_capacity_regression_line, P.RIDERSHIP_CAPACITY_REGRESSION_LINE_SQL),
    (P.pearson_correlation_matrix, P.PEARSON_CORRELATION_MATRIX_SQL),
    (P.spearman_correlation_matrix, P.SPEARMAN_CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def _frame(odd_dir):
    return duck("SELECT DISTINCT * FROM trip_records", odd_dir)[list(P.MEASURES)].astype(float)


def _as_dict(df):
    return {(r["col_a"], r["col_b"]): (r["coefficient"], r["n_pairs"]) for r in df.collect()}


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_correlations_match_pandas(spark, odd_dir, method):
    job = {"pearson": P.pearson_correlation_matrix, "spearman": P.spearman_correlation_matrix}[method]
    got = _as_dict(job(spark, odd_dir))
    pdf = _frame(odd_dir)
    assert len(got) == 36
    for a, b in itertools.product(P.MEASURES, repeat=2):
        sub = pdf[[a, b]].dropna() if a != b else pdf[[a]].dropna()
        x = sub[a]
        y = sub[b] if a != b else sub[a]
        if method == "spearman":
            x, y = x.rank(), y.rank()
        exp = np.corrcoef(x, y)[0, 1] if len(sub) >= 2 and x.std() > 0 and y.std() > 0 else None
        coef, n = got[(a, b)]
        assert n == len(sub)
        if exp is None:
            assert coef is None
        else:
            assert coef == pytest.approx(exp, abs=1e-9)


def _tau_b(x, y):
    nc = nd = tx = ty = 0
    n = len(x)
    for i in range(n):
        for j in range(i + 1, n):
            dx, dy = x[i] - x[j], y[i] - y[j]
            if dx == 0 and dy == 0:
                tx += 1
                ty += 1
            elif dx == 0:
                tx += 1
            elif dy == 0:
                ty += 1
            elif dx * dy > 0:
                nc += 1
            else:
                nd += 1
    n0 = n * (n - 1) / 2
    den = math.sqrt((n0 - tx) * (n0 - ty))
    return (nc - nd) / den if den > 0 else None


def test_kendall_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(120):
        a = float(rng.integers(0, 6))
        b = None if i % 11 == 0 else float(rng.integers(0, 4)) + (a if i % 3 else 0)
        c = 5.0
        rows.append((a, b, c))
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = _as_dict(CH.kendall_matrix(df, ["a", "b", "c"]))
    pairs = [(x, y) for x, y, _ in rows if y is not None]
    exp = _tau_b([p[0] for p in pairs], [p[1] for p in pairs])
    assert got[("a", "b")][0] == pytest.approx(exp, abs=1e-12)
    assert got[("b", "a")][1] == len(pairs)
    assert got[("a", "c")][0] is None
    assert got[("a", "a")][0] == pytest.approx(1.0)


def test_kendall_job_is_symmetric(spark, odd_dir):
    got = _as_dict(P.kendall_correlation_matrix(spark, odd_dir))
    assert len(got) == 36
    for (a, b), v in got.items():
        assert got[(b, a)] == v


def plain_concordance(a, b, w):
    sign = np.sign(a[:, None] - a) * np.sign(b[:, None] - b)
    return float((sign * w[:, None] * w).sum() / 2)


def test_concordance_equals_comparing_all_pairs():
    rng = np.random.default_rng(3)
    for n, levels in ((0, 1), (1, 1), (2, 2), (50, 3), (400, 400), (400, 20)):
        a, b, w = rng.integers(0, levels, n) / 3, rng.normal(size=n).round(1), rng.integers(1, 9, n)
        assert CH.concordance(a, b, w) == plain_concordance(a, b, w)


@pytest.mark.parametrize("factor", [64, 2])
def test_concordance_over_many_ranges(spark, monkeypatch, factor):
    """One value of the first pair holds half of all points."""
    monkeypatch.setattr(CH, "RANGE_FACTOR", factor)
    rng = np.random.default_rng(5)
    a = np.where(rng.random(1500) < 0.5, 7.0, rng.normal(7, 3, 1500).round(2))
    points = {0: (a, rng.normal(size=1500).round(2) + a / 9), 4: (rng.integers(0, 3, 60) * 1.0, rng.normal(size=60)), 9: (np.ones(5), np.arange(5.0))}
    weights = {pair: rng.integers(1, 4, len(x)) for pair, (x, _) in points.items()}
    rows = [(pair, float(x), float(y), int(w)) for pair, (xs, ys) in points.items() for x, y, w in zip(xs, ys, weights[pair])]
    cells = spark.createDataFrame(rows, "pair int, a double, b double, w long").repartition(5)
    assert dict(CH.concordances(cells).collect()) == {pair: plain_concordance(*xy, weights[pair]) for pair, xy in points.items()}
