"""Ridership reports against their SQL statements, on the odd tables and sf0.01."""

import pytest

from farebox.plans import ridership_reports as P
from tests.helpers import assert_same

CASES = [
    (P.monthly_route_utilization, P.MONTHLY_ROUTE_UTILIZATION_SQL),
    (P.daily_route_ridership, P.DAILY_ROUTE_RIDERSHIP_SQL),
    (P.weekly_route_ridership, P.WEEKLY_ROUTE_RIDERSHIP_SQL),
    (P.ridership_by_departure_hour, P.RIDERSHIP_BY_DEPARTURE_HOUR_SQL),
    (P.single_route_monthly_ridership, P.SINGLE_ROUTE_MONTHLY_RIDERSHIP_SQL),
    (P.daily_route_summary, P.DAILY_ROUTE_SUMMARY_SQL),
    (P.route_punctuality, P.ROUTE_PUNCTUALITY_SQL),
    (P.route_monthly_delay_comparison, P.ROUTE_MONTHLY_DELAY_COMPARISON_SQL),
    (P.top_routes_by_ridership, P.TOP_ROUTES_BY_RIDERSHIP_SQL),
    (P.top_stops_by_ridership, P.TOP_STOPS_BY_RIDERSHIP_SQL),
    (P.ridership_trend_series, P.RIDERSHIP_TREND_SERIES_SQL),
    (P.multi_period_ridership_trends, P.MULTI_PERIOD_RIDERSHIP_TRENDS_SQL),
    (P.route_delay_boxes, P.ROUTE_DELAY_BOXES_SQL),
    (P.remote_work_brackets, P.REMOTE_WORK_BRACKETS_SQL),
    (P.weekday_weekend_remote_brackets, P.WEEKDAY_WEEKEND_REMOTE_BRACKETS_SQL),
    (P.route_capacity_pressure, P.ROUTE_CAPACITY_PRESSURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_report_matches_sql_at_sf001(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), sql, mid_dir)
