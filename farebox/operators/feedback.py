"""Rider-feedback operators: processing, lexicon sentiment, keywords, topics, shares.

Per-row work is built-in column expressions in one narrow stage.  Corpus
statistics (keyword and topic counts) are one distributed aggregate on the
word, combined map-side first so frequent words do not overload a task; only
the few winning words reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import text as X

LABELS = ("positive", "negative", "neutral")


def require_columns(df: DataFrame, *columns: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"required column(s) missing: {missing}")
    return df


def clean_and_filter(df: DataFrame, text_col: str = "feedback_text", min_words: int = 5,
                     max_chars: int = 1000) -> DataFrame:
    """Add ``clean_text``; keep rows with at least ``min_words`` words; cut to ``max_chars``."""
    require_columns(df, text_col)
    cleaned = df.withColumn("clean_text", X.clean_text(text_col))
    return (cleaned.filter(X.word_count("clean_text") >= min_words)
            .withColumn("clean_text", F.substring("clean_text", 1, max_chars)))


def text_measures(df: DataFrame, col: str = "clean_text") -> DataFrame:
    """Character, word and sentence counts, mean word length and ! / ? counts of ``col``."""
    c = F.col(col)
    wc = X.word_count(c)
    letters = F.length(F.regexp_replace(c, X.WS_RUN, ""))
    return df.withColumns({
        "char_count": F.length(c).cast("int"),
        "word_count": wc,
        "sentence_count": (F.regexp_count(c, F.lit(r"[.!?]+")) + 1).cast("int"),
        "avg_word_length": F.when(wc > 0, letters / wc).otherwise(F.lit(0.0)),
        "exclamation_count": F.regexp_count(c, F.lit("!")).cast("int"),
        "question_count": F.regexp_count(c, F.lit(r"\?")).cast("int"),
    })


def keyword_counts(df: DataFrame, words_col: str, key_col: str | None = None) -> DataFrame:
    """Occurrences (and, with a row key, documents) per word over a word-array column."""
    exploded = df.select(*([key_col] if key_col else []), F.explode(words_col).alias("word"))
    if key_col is None:
        return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    per_doc = exploded.groupBy(key_col, "word").agg(F.count(F.lit(1)).alias("_n"))
    return per_doc.groupBy("word").agg(F.sum("_n").alias("occurrences"),
                                       F.count(F.lit(1)).alias("documents"))


def top_keywords(df: DataFrame, col: str = "clean_text", n: int = 20, min_len: int = 3,
                 key_col: str | None = None) -> DataFrame:
    """The ``n`` most frequent words longer than ``min_len - 1`` characters, ties by word, with rank."""
    words = df.select(*([key_col] if key_col else []),
                      X.long_tokens(X.words(col), min_len).alias("_w"))
    counts = keyword_counts(words, "_w", key_col)
    top = counts.orderBy(F.desc("occurrences"), F.asc("word")).limit(n)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("occurrences"), F.asc("word"))).cast("int"))


def flag_keywords(df: DataFrame, keywords: list[str], col: str = "clean_text",
                  out_col: str = "keywords") -> DataFrame:
    """Array of the given keywords (in rank order) that occur as words of ``col``."""
    if not keywords:
        return df.withColumn(out_col, F.array().cast("array<string>"))
    present = X.words(col)
    kw = F.array(*[F.lit(k) for k in keywords])
    return df.withColumn(out_col, F.filter(kw, lambda k: F.array_contains(present, k)))


def process_feedback(df: DataFrame, keywords: list[str] | None = None, n_keywords: int = 20):
    """Clean, filter and measure feedback; returns (table, keyword list).

    The keyword list is fitted on the kept rows unless given, so a list
    learned once can be applied to new data.
    """
    kept = text_measures(clean_and_filter(df))
    if keywords is None:
        kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
        keywords = [r["word"] for r in top_keywords(kept, n=n_keywords).orderBy("rank").collect()]
    out = flag_keywords(kept, keywords).withColumn("feedback_ts", X.parse_feedback_date("feedback_date"))
    return out, keywords


def score_sentiment(df: DataFrame, text_col: str = "clean_text", positive=X.POSITIVE_WORDS,
                    negative=X.NEGATIVE_WORDS, label_col: str = "sentiment") -> DataFrame:
    """Lexicon sentiment of each row: tokens, processed_text, four scores and a label."""
    normalised = X.clean_text(text_col, remove_urls=False, remove_emails=False)
    tokens = X.long_tokens(F.split(normalised, " "), 3)
    scored = df.withColumn("tokens", tokens).withColumn(
        "processed_text", F.array_join("tokens", " "))
    scored = scored.withColumns(X.lexicon_scores("tokens", positive, negative))
    return scored.withColumn(label_col, X.sentiment_label("sentiment_compound"))


def class_top_words(df: DataFrame, class_col: str, words_col: str, n: int = 5) -> DataFrame:
    """Per class, the ``n`` words with most occurrences (ties by word): class, rank, word, occurrences."""
    counts = (df.select(class_col, F.explode(words_col).alias("word"))
              .groupBy(class_col, "word").agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy(class_col).orderBy(F.desc("occurrences"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select(class_col, "rank", "word", "occurrences"))


def flag_topics(df: DataFrame, topics: list[tuple[str, str]], tokens_col: str = "tokens") -> DataFrame:
    """Add a 0/1 ``topic_<class>_<word>`` column per (class, word) topic."""
    return df.withColumns({f"topic_{c}_{w}": F.array_contains(tokens_col, w).cast("int")
                           for c, w in topics})


def topic_coverage(scored: DataFrame, topics: DataFrame, class_col: str = "sentiment",
                   tokens_col: str = "tokens") -> DataFrame:
    """Share of each class's rows whose tokens contain each of its topic words."""
    per_class = scored.groupBy(class_col).agg(F.count(F.lit(1)).alias("_rows"))
    hits = (scored.select(class_col, F.explode(F.array_distinct(tokens_col)).alias("word"))
            .join(F.broadcast(topics.select(class_col, "word")), [class_col, "word"], "left_semi")
            .groupBy(class_col, "word").agg(F.count(F.lit(1)).alias("rows")))
    return (topics.select(class_col, "word")
            .join(hits, [class_col, "word"], "left")
            .join(F.broadcast(per_class), class_col, "left")
            .select(class_col, "word",
                    F.coalesce(F.col("rows") / F.col("_rows"), F.lit(0.0)).alias("coverage"),
                    F.coalesce("rows", F.lit(0)).alias("rows"))
            .orderBy(F.desc("coverage"), class_col, "word"))


def class_shares(df: DataFrame, group_col: str, class_col: str, labels=LABELS,
                 scale: float = 1.0, value_name: str = "share") -> DataFrame:
    """Long-form share of each label within each group, absent labels as 0.

    Counts per (group, label) are pivoted over the fixed label list and
    unpivoted again, which zero-fills without a cross join.
    """
    wide = (df.groupBy(group_col).pivot(class_col, list(labels)).count().na.fill(0, list(labels)))
    total = sum((F.col(lab) for lab in labels), F.lit(0))
    wide = wide.withColumn("_total", total)
    stacked = wide.unpivot([group_col, "_total"], list(labels), class_col, "rows")
    return stacked.select(group_col, class_col,
                          (F.lit(scale) * F.col("rows") / F.col("_total")).alias(value_name),
                          F.col("rows").cast("bigint").alias("rows"))


def sentiment_trend(scored: DataFrame, grouping: str = "monthly", ts_col: str = "feedback_ts", by: tuple[str, ...] = ()) -> DataFrame:
    """Mean scores and positive share per day, Monday-start week or month, and per further columns ``by``."""
    unit = {"daily": "day", "weekly": "week", "monthly": "month"}.get(grouping)
    if unit is None:
        raise ValueError("grouping must be daily, weekly or monthly")
    return (scored.dropna(subset=[ts_col, *by])
            .withColumn("time_group", F.date_trunc(unit, ts_col).cast("timestamp_ntz"))
            .groupBy(*by, "time_group")
            .agg(F.avg("sentiment_positive").alias("mean_positive"),
                 F.avg("sentiment_negative").alias("mean_negative"),
                 F.avg("sentiment_compound").alias("mean_compound"),
                 F.avg((F.col("sentiment") == "positive").cast("double")).alias("positive_ratio"),
                 F.count(F.lit(1)).alias("comments")))


def lemmatize(df: DataFrame, word_forms: DataFrame, text_col: str = "feedback_text",
              key_col: str = "feedback_id") -> DataFrame:
    """Base-form tokens without stop words: ``lemmas`` array and ``processed_text``.

    Tokens are joined to the word forms and regrouped per row (``key_col`` is
    unique); a word without a form stays as it is, a null text gives null.
    The lemmas are as large as the texts, so they are merged by key and never broadcast.
    """
    tokens = X.letter_runs(F.lower(F.col(text_col)))
    forms = word_forms.select("term", "lemma", "is_stopword").dropDuplicates(["term"])
    lemmas = (df.select(key_col, F.posexplode(tokens).alias("pos", "term")).join(forms, "term", "left")
              .filter(~F.coalesce("is_stopword", F.lit(False)))
              .groupBy(key_col).agg(F.array_sort(F.collect_list(
                  F.struct("pos", F.coalesce("lemma", "term").alias("lemma")))).alias("_l")))
    found = F.coalesce(F.col("_l.lemma"), F.array().cast("array<string>"))
    out = df.join(lemmas.hint("merge"), key_col, "left").withColumn("lemmas", F.when(tokens.isNotNull(), found)).drop("_l")
    return out.withColumn("processed_text", F.array_join("lemmas", " "))


def empty_topics(spark) -> DataFrame:
    return spark.createDataFrame([], T.StructType([T.StructField("sentiment", T.StringType()),
                                                   T.StructField("word", T.StringType())]))


def overall_shares(df: DataFrame, class_col: str = "sentiment", labels=LABELS) -> DataFrame:
    """Share of each label over all rows (absent labels as 0)."""
    keyed = df.withColumn("_all", F.lit("all"))
    return class_shares(keyed, "_all", class_col, labels).drop("_all")
