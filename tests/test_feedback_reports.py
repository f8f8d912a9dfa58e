"""Feedback jobs against SQL, worked examples and a brute-force lemmatiser."""

import re

import pytest
from pyspark.sql import functions as F

from farebox.functions import text as X
from farebox.operators import feedback as FB
from farebox.plans import feedback_reports as P
from farebox.session import fresh_path, processed_path
from tests.helpers import assert_same

CASES = [
    (P.process_feedback, P.PROCESS_FEEDBACK_SQL),
    (P.feedback_sentiment_scoring, P.FEEDBACK_SENTIMENT_SCORING_SQL),
    (P.feedback_top_keywords, P.FEEDBACK_TOP_KEYWORDS_SQL),
    (P.notebook_feedback_prep, P.NOTEBOOK_FEEDBACK_PREP_SQL),
    (P.sentiment_topic_words, P.SENTIMENT_TOPIC_WORDS_SQL),
    (P.rating_class_topic_words, P.RATING_CLASS_TOPIC_WORDS_SQL),
    (P.sentiment_share_by_route, P.SENTIMENT_SHARE_BY_ROUTE_SQL),
    (P.monthly_sentiment_trend, P.MONTHLY_SENTIMENT_TREND_SQL),
    (P.topic_word_coverage, P.TOPIC_WORD_COVERAGE_SQL),
    (P.rating_sentiment_by_route, P.RATING_SENTIMENT_BY_ROUTE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_job_matches_sql_at_sf001(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), sql, mid_dir)


def test_lexicon_scores_count_hits_among_longer_words(spark):
    # Rider comments made up for the test, with the expected compound score.
    cases = [("Clean seats, friendly crew, but a broken door", 1 / 7), ("Horrible, dirty, late", -1.0),
             ("Is this line always so slow?! My connection left without me.", -1 / 7), ("No, it is.", 0.0)]
    df = spark.createDataFrame([(t, s) for t, s in cases], "feedback_text string, expected double")
    for r in FB.score_sentiment(df.withColumn("clean_text", X.clean_text("feedback_text"))).collect():
        assert r["sentiment_compound"] == pytest.approx(r["expected"]), r["feedback_text"]


def test_clean_text_removes_links_addresses_and_unicode_punctuation(spark):
    # The link and the address are made up for the test.
    df = spark.createDataFrame([("Refund form at http://fares.example/claim?id=7 rejected;\n"
                                 "wrote to desk@fares.example \u2014 no r\u00e9ponse!",)], "t string")
    assert df.select(X.clean_text("t")).first()[0] == "refund form at rejected wrote to no r\u00e9ponse"


def test_lemmatize_matches_brute_force(spark, odd_dir):
    fb = P.feedback(spark, odd_dir).select("feedback_id", "feedback_text")
    forms = {r["term"]: (r["lemma"], r["is_stopword"])
             for r in spark.read.parquet(f"{odd_dir}/word_forms.parquet").collect()}
    got = {r["feedback_id"]: list(r["lemmas"]) for r in
           P.lemmatized_feedback_tokens(spark, odd_dir).collect()}
    for r in fb.collect():
        toks = re.findall(r"[^\W\d_]+", (r["feedback_text"] or "").lower())
        exp = [forms[t][0] if t in forms else t for t in toks if not (t in forms and forms[t][1])]
        assert got[r["feedback_id"]] == exp, r["feedback_id"]


def test_lemmas_are_not_broadcast(spark, tmp_path, capsys):
    """They are as large as the comments; only the word forms may be sent to every task."""
    # made-up comments and word forms
    spark.createDataFrame([(i, f"late buses on line {i}") for i in range(50)], "feedback_id bigint, feedback_text string") \
        .write.parquet(f"{tmp_path}/feedback.parquet")
    spark.createDataFrame([("buses", "bus", False), ("on", "on", True)], "term string, lemma string, is_stopword boolean") \
        .write.parquet(f"{tmp_path}/word_forms.parquet")
    got = P.lemmatized_feedback_tokens(spark, str(tmp_path))
    assert {tuple(r.lemmas) for r in got.collect()} == {("late", "bus", "line")} and got.count() == 50
    capsys.readouterr()
    got.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [feedback_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_topic_flags(spark, odd_dir):
    path = fresh_path(spark, "flagged")
    P.sentiment_topic_words(spark, odd_dir, flagged_path=path)
    out = spark.read.parquet(path)
    flags = [c for c in out.columns if c.startswith("topic_")]
    assert 1 <= len(flags) <= 15


def test_transformer_scores_use_model_and_fall_back(spark, odd_dir):
    import numpy as np
    from farebox.ml.transformer_scoring import transformer_sentiment

    def make():
        def predict(texts):
            out = []
            for t in texts:
                if "fail" in t:
                    out.append([np.nan, np.nan, np.nan])
                else:
                    out.append([0.0, 0.0, 2.0] if "good" in t else [2.0, 0.0, 0.0])
            return np.array(out)
        return predict

    # Made-up comments for the test.
    df = spark.createDataFrame([(1, "a good ride today ok"), (2, "awful late bus again"),
                                (3, "please fail this one good"), (4, "")], "feedback_id long, t string")
    rows = FB.score_sentiment(df.withColumn("clean_text", X.clean_text("t")))
    got = {r["feedback_id"]: r for r in transformer_sentiment(rows, make).collect()}
    e2 = np.exp(2.0)
    assert got[1]["scorer"] == "transformer"
    assert got[1]["sentiment_positive"] == pytest.approx(e2 / (e2 + 2))
    assert got[1]["sentiment"] == "positive" and got[2]["sentiment"] == "negative"
    assert got[3]["scorer"] == "lexicon" and got[3]["sentiment_compound"] == pytest.approx(0.2)
    assert got[4]["sentiment_neutral"] == 1.0 and got[4]["scorer"] == "lexicon"
    job = P.transformer_sentiment_scores(spark, odd_dir)
    assert job.filter("scorer <> 'lexicon'").count() == 0


def test_feedback_without_its_text_column_is_refused(spark, tmp_path):
    spark.createDataFrame([(1, "2024-01-01")], "feedback_id long, feedback_date string").write.parquet(str(tmp_path / "feedback.parquet"))
    with pytest.raises(ValueError, match="feedback_text"):
        P.process_feedback(spark, str(tmp_path))


def test_processed_feedback_replaces_earlier_output(spark, small_dir):
    for _ in range(2):
        rows = P.process_feedback(spark, small_dir).count()
    assert spark.read.parquet(processed_path(spark, small_dir, "feedback")).count() == rows
    assert spark.read.parquet(processed_path(spark, small_dir, "feedback_keywords")).count() == 20
