"""Text expressions for rider feedback.

Java's ``\\w`` and ``\\s`` are ASCII-only, so word characters and white space
are spelled out as Unicode classes: a word character is a letter, a digit or
an underscore; white space includes no-break and other Unicode spaces,
information separators and NEL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"\p{L}\p{N}_"
SPACE_CHAR = r"\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}"
WS_RUN = f"[{SPACE_CHAR}]+"
NON_WORD_NON_SPACE = f"[^{WORD_CHAR}{SPACE_CHAR}]"
URL = r"https?://[^" + SPACE_CHAR + r"]+|www\.[^" + SPACE_CHAR + r"]+"
EMAIL_RUN = f"[^{SPACE_CHAR}]*@[^{SPACE_CHAR}]*"
DATE_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Default sentiment lexicon: the words that count as positive and as negative.
POSITIVE_WORDS = ("amazing", "awesome", "best", "clean", "comfortable", "convenient", "easy",
                  "efficient", "excellent", "fast", "friendly", "good", "great", "helpful",
                  "love", "nice", "perfect", "punctual", "recommend", "reliable")
NEGATIVE_WORDS = ("awful", "bad", "broken", "crowded", "delay", "difficult", "dirty",
                  "disappointing", "expensive", "hate", "horrible", "inconvenient", "late",
                  "poor", "rude", "slow", "terrible", "uncomfortable", "unreliable", "worst")

# Words left out of the rating-class topic lists (those of three or more letters).
TOPIC_STOP_WORDS = ("and", "are", "been", "being", "bus", "but", "for", "had", "has", "have",
                    "route", "the", "transit", "very", "was", "with")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col, lowercase: bool = True, remove_urls: bool = True,
               remove_emails: bool = True, remove_punctuation: bool = True) -> Column:
    """Null to ''; lower-case; drop URLs, e-mail-like runs and punctuation; collapse white space."""
    c = F.coalesce(_c(col), F.lit(""))
    if lowercase:
        c = F.lower(c)
    if remove_urls:
        c = F.regexp_replace(c, URL, "")
    if remove_emails:
        c = F.regexp_replace(c, EMAIL_RUN, "")
    if remove_punctuation:
        c = F.regexp_replace(c, NON_WORD_NON_SPACE, "")
    c = F.regexp_replace(c, WS_RUN, " ")
    return F.regexp_replace(c, r"^ +| +$", "")


def word_count(col) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(F.coalesce(_c(col), F.lit("")), F.lit(f"[^{SPACE_CHAR}]+")).cast("int")


def words(col) -> Column:
    """Maximal runs of non-white-space characters, in text order."""
    return F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(f"([^{SPACE_CHAR}]+)"), 1)


def letter_runs(col) -> Column:
    """Maximal runs of Unicode letters in text order."""
    return F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(r"(\p{L}+)"), 1)


def ascii_words(col, min_len: int = 3) -> Column:
    """Whole a-z words of at least ``min_len`` letters not touching another word character."""
    pattern = f"(?<![{WORD_CHAR}])([a-z]{{{min_len},}})(?![{WORD_CHAR}])"
    return F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(pattern), 1)


def long_tokens(tokens, min_len: int = 3) -> Column:
    """Tokens with at least ``min_len`` characters."""
    return F.filter(_c(tokens), lambda t: F.length(t) >= min_len)


def parse_feedback_date(col) -> Column:
    """'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' as timestamp_ntz; anything else null."""
    c = _c(col)
    return F.when(c.rlike(DATE_FORMAT), c.try_cast("timestamp_ntz"))


def lexicon_scores(tokens, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> dict[str, Column]:
    """Hit-rate sentiment over a token array: positive, negative, neutral and compound."""
    t = _c(tokens)
    n = F.size(t)
    p = F.size(F.filter(t, lambda w: w.isin(list(positive))))
    q = F.size(F.filter(t, lambda w: w.isin(list(negative))))
    pos = F.when(n > 0, p / n).otherwise(F.lit(0.0))
    neg = F.when(n > 0, q / n).otherwise(F.lit(0.0))
    return {
        "sentiment_positive": pos,
        "sentiment_negative": neg,
        "sentiment_neutral": F.when(n > 0, 1.0 - p / n - q / n).otherwise(F.lit(1.0)),
        "sentiment_compound": F.when(n > 0, (p - q) / n).otherwise(F.lit(0.0)),
    }


def sentiment_label(compound, threshold: float = 0.05) -> Column:
    c = _c(compound)
    return F.when(c > threshold, "positive").when(c < -threshold, "negative").otherwise("neutral")


def rating_class(rating) -> Column:
    """'positive' for ratings >= 4, 'negative' for <= 2, otherwise (null too) 'neutral'."""
    r = _c(rating)
    return F.when(r >= 4, "positive").when(r <= 2, "negative").otherwise("neutral")
