"""Rider-feedback jobs: processing, lexicon sentiment, keywords, lemmas, topics and shares.

The ``*_SQL`` constants restate results in SQL over a ``feedback`` view with
the same regular expressions (they mean the same in Java and RE2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import text as X
from farebox.operators import feedback as FB
from farebox.session import fresh_path, processed_path
from farebox.sources.files import read_source, require_columns, save_table, table_version

PROCESSED_COLUMNS = ["feedback_id", "clean_text", "feedback_ts", "rating", "route_id", "char_count",
                     "word_count", "sentence_count", "avg_word_length", "exclamation_count",
                     "question_count", "keywords"]
SCORE_COLUMNS = ["sentiment_positive", "sentiment_negative", "sentiment_neutral",
                 "sentiment_compound", "sentiment"]


#: Paths of scored feedback, by session and state of the feedback.
_SCORED: dict[tuple, str] = {}


def feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "feedback")


def processed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    return FB.process_feedback(feedback(spark, data_dir))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed feedback with lexicon scores and all its columns.

    The table is written once per session and state of the feedback; all reports read it from there.
    """
    key = (spark.sparkContext.applicationId, data_dir, table_version(spark, data_dir, "feedback"))
    if key not in _SCORED:
        table = FB.clean_and_filter(feedback(spark, data_dir)).withColumn(
            "feedback_ts", X.parse_feedback_date("feedback_date"))
        _SCORED[key] = save_table(FB.score_sentiment(table), fresh_path(spark, "processed", "feedback_scored"), "parquet")
    return spark.read.parquet(_SCORED[key])


# ------------------------------------------------------------------ SQL pieces

def _q(s) -> str:
    return "[" + ", ".join(f"'{w}'" for w in s) + "]"


_CLEAN_SQL = (f"regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
              f"lower(coalesce(feedback_text, '')), '{X.URL}', '', 'g'), '{X.EMAIL_RUN}', '', 'g'), "
              f"'{X.NON_WORD_NON_SPACE}', '', 'g'), '{X.WS_RUN}', ' ', 'g'), '^ +| +$', '', 'g')")
_KEPT_SQL = f"""kept AS (SELECT *, substring(ct, 1, 1000) AS clean_text FROM
  (SELECT *, {_CLEAN_SQL} AS ct FROM feedback) c
  WHERE len(regexp_extract_all(ct, '[^{X.SPACE_CHAR}]+')) >= 5)"""
_TS_SQL = (f"CASE WHEN regexp_matches(feedback_date, '{X.DATE_FORMAT}') "
           f"THEN TRY_CAST(feedback_date AS TIMESTAMP) END")
_TOKENS_SQL = "list_filter(string_split(clean_text, ' '), lambda t: length(t) >= 3)"
_SCORED_SQL = f"""scored AS (
  SELECT feedback_id, route_id, feedback_ts, tokens, array_to_string(tokens, ' ') AS processed_text,
    CASE WHEN n > 0 THEN p / n ELSE 0.0 END AS sentiment_positive,
    CASE WHEN n > 0 THEN q / n ELSE 0.0 END AS sentiment_negative,
    CASE WHEN n > 0 THEN 1.0 - p / n - q / n ELSE 1.0 END AS sentiment_neutral,
    CASE WHEN n > 0 THEN (p - q) / n ELSE 0.0 END AS sentiment_compound
  FROM (SELECT *, CAST(len(tokens) AS DOUBLE) AS n,
          len(list_filter(tokens, lambda t: list_contains({_q(X.POSITIVE_WORDS)}, t))) AS p,
          len(list_filter(tokens, lambda t: list_contains({_q(X.NEGATIVE_WORDS)}, t))) AS q
        FROM (SELECT *, {_TS_SQL} AS feedback_ts, {_TOKENS_SQL} AS tokens FROM kept) k) s),
labelled AS (SELECT *, CASE WHEN sentiment_compound > 0.05 THEN 'positive'
  WHEN sentiment_compound < -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment FROM scored)"""


PROCESS_FEEDBACK_SQL = f"""
WITH {_KEPT_SQL},
w AS (SELECT unnest(regexp_extract_all(clean_text, '[^{X.SPACE_CHAR}]+')) AS word FROM kept),
top AS (SELECT list(word ORDER BY n DESC, word) AS kws FROM
        (SELECT word, count(*) AS n FROM w WHERE length(word) >= 3 GROUP BY 1 ORDER BY n DESC, word LIMIT 20) t)
SELECT feedback_id, clean_text, {_TS_SQL} AS feedback_ts, rating, route_id,
  CAST(length(clean_text) AS INT) AS char_count,
  CAST(len(regexp_extract_all(clean_text, '[^{X.SPACE_CHAR}]+')) AS INT) AS word_count,
  CAST(len(regexp_extract_all(clean_text, '[.!?]+')) + 1 AS INT) AS sentence_count,
  CASE WHEN len(regexp_extract_all(clean_text, '[^{X.SPACE_CHAR}]+')) > 0
    THEN length(regexp_replace(clean_text, '{X.WS_RUN}', '', 'g'))
         / len(regexp_extract_all(clean_text, '[^{X.SPACE_CHAR}]+')) ELSE 0.0 END AS avg_word_length,
  CAST(len(regexp_extract_all(clean_text, '!')) AS INT) AS exclamation_count,
  CAST(len(regexp_extract_all(clean_text, '[?]')) AS INT) AS question_count,
  coalesce(list_filter(kws, lambda k: list_contains(regexp_extract_all(clean_text, '[^{X.SPACE_CHAR}]+'), k)),
           []) AS keywords
FROM kept, top"""


def process_feedback(spark: SparkSession, data_dir: str, out_path: str | None = None,
                     keywords_path: str | None = None) -> DataFrame:
    """Clean, filter and measure rider comments and flag the corpus's top-20 keywords.

    Writes the processed table and the keyword list, a side table for reuse on new data,
    to the processed folder unless paths are given, and returns the processed rows.
    """
    require_columns(spark, data_dir, "feedback", ["feedback_text"])
    spark_df, keywords = processed(spark, data_dir)
    out = spark_df.select(*PROCESSED_COLUMNS)
    path = out_path or processed_path(spark, data_dir, "feedback")
    save_table(out, path, "parquet")
    kw_rows = [(i + 1, w) for i, w in enumerate(keywords)]
    save_table(spark.createDataFrame(kw_rows, "rank int, word string"),
               keywords_path or processed_path(spark, data_dir, "feedback_keywords"), "parquet")
    return spark.read.parquet(path)


FEEDBACK_SENTIMENT_SCORING_SQL = f"""
WITH {_KEPT_SQL}, {_SCORED_SQL}
SELECT feedback_id, processed_text, sentiment_positive, sentiment_negative, sentiment_neutral,
  sentiment_compound, sentiment FROM labelled"""


def feedback_sentiment_scoring(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Lexicon sentiment scores and label of every processed comment; written for later reports."""
    out = scored(spark, data_dir).select("feedback_id", "processed_text", *SCORE_COLUMNS)
    path = out_path or processed_path(spark, data_dir, "feedback_scored")
    save_table(out, path, "parquet")
    return spark.read.parquet(path)


FEEDBACK_TOP_KEYWORDS_SQL = f"""
WITH {_KEPT_SQL},
w AS (SELECT feedback_id, unnest(regexp_extract_all(clean_text, '[^{X.SPACE_CHAR}]+')) AS word FROM kept)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INT) AS rank, word, occurrences, documents
FROM (SELECT word, count(*) AS occurrences, count(DISTINCT feedback_id) AS documents FROM w
      WHERE length(word) >= 3 GROUP BY 1 ORDER BY occurrences DESC, word LIMIT 20) t"""


def feedback_top_keywords(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The corpus's most frequent words (longer than 2 characters) with occurrences and documents."""
    kept = FB.clean_and_filter(feedback(spark, data_dir))
    top = FB.top_keywords(kept, n=n, key_col="feedback_id")
    return top.select("rank", "word", "occurrences", "documents")


NOTEBOOK_FEEDBACK_PREP_SQL = f"""
SELECT feedback_id, lower(feedback_text) AS clean_text, CAST(length(feedback_text) AS INT) AS text_length,
  CAST(len(regexp_extract_all(feedback_text, '[^{X.SPACE_CHAR}]+')) AS INT) AS word_count,
  {_TS_SQL} AS feedback_ts, rating, route_id
FROM feedback
WHERE feedback_text IS NOT NULL AND len(regexp_extract_all(feedback_text, '[^{X.SPACE_CHAR}]+')) >= 3"""


def notebook_feedback_prep(spark: SparkSession, data_dir: str, min_words: int = 3) -> DataFrame:
    """Light preparation: lower-cased text, length and word counts, parsed date, short texts dropped."""
    df = feedback(spark, data_dir).filter(F.col("feedback_text").isNotNull())
    wc = X.word_count("feedback_text")
    return (df.filter(wc >= min_words)
            .select("feedback_id", F.lower("feedback_text").alias("clean_text"),
                    F.length("feedback_text").cast("int").alias("text_length"),
                    wc.alias("word_count"),
                    X.parse_feedback_date("feedback_date").alias("feedback_ts"),
                    "rating", "route_id"))


def lemmatized_feedback_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-form tokens of each comment without stop words, from the word-form table."""
    df = feedback(spark, data_dir).select("feedback_id", "feedback_text")
    forms = read_source(spark, data_dir, "word_forms")
    return FB.lemmatize(df, forms).select("feedback_id", "lemmas", "processed_text")


SENTIMENT_TOPIC_WORDS_SQL = f"""
WITH {_KEPT_SQL}, {_SCORED_SQL},
c AS (SELECT sentiment, word, count(*) AS occurrences FROM
      (SELECT sentiment, unnest(tokens) AS word FROM labelled) x GROUP BY 1, 2)
SELECT sentiment, CAST(rank AS INT) AS rank, word, occurrences FROM
  (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY occurrences DESC, word) AS rank FROM c) r
WHERE rank <= 5"""


def sentiment_topic_words(spark: SparkSession, data_dir: str, n: int = 5, flagged_path: str | None = None) -> DataFrame:
    """The most frequent words in positive, negative and neutral comments (topic words per class).

    Also writes the scored comments with a 0/1 column per topic word.
    """
    rows = scored(spark, data_dir)
    words = FB.class_top_words(rows, "sentiment", "tokens", n).collect()
    flagged = FB.flag_topics(rows, [(r["sentiment"], r["word"]) for r in words])
    save_table(flagged, flagged_path or processed_path(spark, data_dir, "feedback_topics"), "parquet")
    return spark.createDataFrame(words, "sentiment string, rank int, word string, occurrences bigint")


RATING_CLASS_TOPIC_WORDS_SQL = f"""
WITH w AS (SELECT CASE WHEN rating >= 4 THEN 'positive' WHEN rating <= 2 THEN 'negative' ELSE 'neutral' END
             AS sentiment,
           unnest(regexp_split_to_array(lower(coalesce(feedback_text, '')), '[^{X.WORD_CHAR}]+')) AS word
           FROM feedback),
c AS (SELECT sentiment, word, count(*) AS occurrences FROM w
      WHERE regexp_matches(word, '^[a-z]{{3,}}$') AND word NOT IN ({", ".join(f"'{s}'" for s in X.TOPIC_STOP_WORDS)}) GROUP BY 1, 2)
SELECT sentiment, CAST(rank AS INT) AS rank, word, occurrences FROM
  (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY occurrences DESC, word) AS rank FROM c) r
WHERE rank <= 5"""


def rating_class_topic_words(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Most frequent non-stop a-z words per rating-derived class (>= 4 positive, <= 2 negative)."""
    df = feedback(spark, data_dir).select(
        X.rating_class("rating").alias("sentiment"),
        F.filter(X.ascii_words(F.lower("feedback_text"), 3),
                 lambda w: ~w.isin(list(X.TOPIC_STOP_WORDS))).alias("_w"))
    return FB.class_top_words(df, "sentiment", "_w", n)


SENTIMENT_SHARE_BY_ROUTE_SQL = f"""
WITH {_KEPT_SQL}, {_SCORED_SQL},
r AS (SELECT * FROM labelled WHERE route_id IS NOT NULL),
top AS (SELECT route_id, count(*) AS total FROM r GROUP BY 1 ORDER BY total DESC, route_id LIMIT 10),
l(sentiment) AS (VALUES ('positive'), ('negative'), ('neutral'))
SELECT top.route_id, l.sentiment,
  CAST(count(r.feedback_id) AS DOUBLE) / any_value(total) AS share, count(r.feedback_id) AS rows
FROM top CROSS JOIN l LEFT JOIN r ON r.route_id = top.route_id AND r.sentiment = l.sentiment
GROUP BY 1, 2"""


def sentiment_share_by_route(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Share of each lexicon label within the routes with the most scored comments."""
    rows = scored(spark, data_dir).filter(F.col("route_id").isNotNull())
    best = (rows.groupBy("route_id").count()
            .orderBy(F.desc("count"), F.asc("route_id")).limit(top_n).select("route_id"))
    kept = rows.join(F.broadcast(best), "route_id", "left_semi")
    return FB.class_shares(kept, "route_id", "sentiment")


MONTHLY_SENTIMENT_TREND_SQL = f"""
WITH {_KEPT_SQL}, {_SCORED_SQL}
SELECT date_trunc('month', feedback_ts) AS time_group, avg(sentiment_positive) AS mean_positive,
  avg(sentiment_negative) AS mean_negative, avg(sentiment_compound) AS mean_compound,
  avg(CASE WHEN sentiment = 'positive' THEN 1.0 ELSE 0.0 END) AS positive_ratio, count(*) AS comments
FROM labelled WHERE feedback_ts IS NOT NULL GROUP BY 1"""


def monthly_sentiment_trend(spark: SparkSession, data_dir: str, grouping: str = "monthly", routes: list[str] | None = None) -> DataFrame:
    """Mean lexicon scores and positive share per month (or day or week), of chosen ``routes`` together if given."""
    rows = scored(spark, data_dir)
    return FB.sentiment_trend(rows if routes is None else rows.where(F.col("route_id").isin(routes)), grouping)


ROUTE_SENTIMENT_TREND_SQL = f"""
WITH {_KEPT_SQL}, {_SCORED_SQL}
SELECT route_id, date_trunc('month', feedback_ts) AS time_group, avg(sentiment_positive) AS mean_positive,
  avg(sentiment_negative) AS mean_negative, avg(sentiment_compound) AS mean_compound,
  avg(CASE WHEN sentiment = 'positive' THEN 1.0 ELSE 0.0 END) AS positive_ratio, count(*) AS comments
FROM labelled WHERE feedback_ts IS NOT NULL AND route_id IS NOT NULL GROUP BY 1, 2"""


def route_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sentiment of every route."""
    return FB.sentiment_trend(scored(spark, data_dir), by=("route_id",))


TOPIC_WORD_COVERAGE_SQL = f"""
WITH {_KEPT_SQL}, {_SCORED_SQL},
c AS (SELECT sentiment, word, count(*) AS occurrences FROM
      (SELECT sentiment, unnest(tokens) AS word FROM labelled) x GROUP BY 1, 2),
t AS (SELECT sentiment, word FROM
  (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY occurrences DESC, word) AS rank FROM c) r
  WHERE rank <= 5)
SELECT t.sentiment, t.word,
  count(l.feedback_id) / (SELECT CAST(count(*) AS DOUBLE) FROM labelled x WHERE x.sentiment = t.sentiment)
    AS coverage,
  count(l.feedback_id) AS rows
FROM t LEFT JOIN labelled l ON l.sentiment = t.sentiment AND list_contains(l.tokens, t.word)
GROUP BY 1, 2"""


def topic_word_coverage(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Share of each class's comments containing each of its topic words, widest first."""
    rows = scored(spark, data_dir)
    topics = FB.class_top_words(rows, "sentiment", "tokens", n)
    return FB.topic_coverage(rows, topics)


RATING_SENTIMENT_BY_ROUTE_SQL = """
WITH r AS (SELECT route_id, CASE WHEN rating >= 4 THEN 'positive' WHEN rating <= 2 THEN 'negative'
             ELSE 'neutral' END AS sentiment FROM feedback WHERE route_id IS NOT NULL),
g AS (SELECT route_id, count(*) AS total FROM r GROUP BY 1),
l(sentiment) AS (VALUES ('positive'), ('negative'), ('neutral'))
SELECT g.route_id, l.sentiment, 100.0 * count(r.route_id) / any_value(total) AS percentage,
  count(r.route_id) AS rows
FROM g CROSS JOIN l LEFT JOIN r ON r.route_id = g.route_id AND r.sentiment = l.sentiment
GROUP BY 1, 2"""


def rating_sentiment_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentages of positive, neutral and negative ratings per route, long form."""
    df = (feedback(spark, data_dir).filter(F.col("route_id").isNotNull())
          .select("route_id", X.rating_class("rating").alias("sentiment")))
    return FB.class_shares(df, "route_id", "sentiment", ("positive", "neutral", "negative"),
                           100.0, "percentage")


def transformer_sentiment_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                                 batch_size: int = 16) -> DataFrame:
    """Transformer sentiment of each processed comment in distributed batches, lexicon on failure.

    ``model_dir`` holds an ONNX sentiment classifier and its tokenizer; without
    one, every row keeps its lexicon score and says so in ``scorer``.
    """
    from farebox.ml.transformer_scoring import onnx_predict_fn, transformer_sentiment
    rows = scored(spark, data_dir)
    out = transformer_sentiment(rows, onnx_predict_fn(model_dir), "processed_text", batch_size)
    return out.select("feedback_id", "processed_text", *SCORE_COLUMNS, "scorer")
