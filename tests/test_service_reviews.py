"""Reviews per stop and per route against SQL, and trends of chosen routes."""

import pytest

from farebox.plans import feedback_reports as FR
from farebox.plans import service_reviews as P
from tests.helpers import assert_same

CASES = [(P.stop_feedback_sentiment, P.STOP_FEEDBACK_SENTIMENT_SQL), (P.route_service_scorecard, P.ROUTE_SERVICE_SCORECARD_SQL),
         (FR.route_sentiment_trend, FR.ROUTE_SENTIMENT_TREND_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_review_matches_sql(spark, odd_dir, mid_dir, job, sql):
    for folder in (odd_dir, mid_dir):
        assert_same(job(spark, folder), sql, folder)


def test_trend_of_one_route_equals_its_rows(spark, mid_dir):
    of_all = FR.route_sentiment_trend(spark, mid_dir).where("route_id = 'R001'").drop("route_id")
    assert of_all.count() > 3
    near = lambda rows: sorted((r[0], r[-1], round(r[3], 9)) for r in rows.collect())
    assert near(FR.monthly_sentiment_trend(spark, mid_dir, routes=["R001"])) == near(of_all)
