"""Secrets in texts: known forms by pattern, unknown ones by the entropy of their characters.

Known forms are assignments of a value to a word such as ``password``, access key ids
and long hexadecimal strings.  Every other long string of key-like characters is a
candidate: a window slides over it, keeping the count of each character, and if the
Shannon entropy of a window exceeds the limit of the string's character class, the
string is reported as ``entropy``.  Strings that the allow-list matches, or that
overlap a known form, are not reported.

Positions are code points, the end exclusive.  Null and empty texts have no spans;
rows are independent of each other, so repeated rows give repeated results.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the secret, and its least length.  An assignment takes the whole value
#: before its length is judged, so that a short value never lets a match begin inside it.
FORMS = (
    ("assign", r"(?i:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", 2, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
)
#: Cheap tests that any text with a long enough match passes.
HINTS = {"assign": r"[dtnyDTNY][\"']?\x20*[:=]", "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}
#: Candidates mix letters and digits; words and numbers alone are no keys.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Least bits per character of a window, by the characters that the candidate uses.
LIMITS = (("^[0-9a-fA-F]+$", 3.0), ("^[A-Z0-9]+$", 3.4), ("", 3.7))
#: Identifiers that look random and are public: UUIDs, dashed or underscored words, paths, placeholders.
#: Possessive repetition keeps the matcher from recursing on each word of a long string.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^[A-Za-z]*+(?:[-_/=+]++(?:[0-9]++|[A-Za-z]*+))*+$",
           r"(?i)example|placeholder|changeme|xxxx")
SPAN = "array<struct<start:int,kind:int,end:int>>"
#: Code points of a long text that are looked through to find a place in it.
BLOCK = 512
#: Stands for the characters of known forms while candidates are looked for.
TAKEN = "\x01"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _before(values: Column, merge) -> Column:
    """For each of ``values``, all earlier ones merged, from 0 on.

    An array that grows by one element is copied at each step.  So blocks are merged first and then each block
    is gone through by itself, which copies about size ** (4 / 3) elements in all.
    """
    def steps(items: Column, start: Column) -> Column:
        return F.slice(F.aggregate(items, F.array(start), lambda done, x: F.concat(
            done, F.array(merge(F.element_at(done, -1), x)))), F.lit(1), F.size(items))

    def in_blocks(array: Column) -> Column:
        width = F.greatest(F.lit(16), F.cbrt(2 * F.size(array)).cast("int"))
        firsts = F.sequence(F.lit(0), F.greatest(F.size(array) - 1, F.lit(0)), width)
        blocks = F.transform(firsts, lambda first: F.slice(array, first + 1, width))
        return _with(blocks, lambda all_: F.flatten(F.zip_with(
            all_, steps(F.transform(all_, lambda block: F.aggregate(block, F.lit(0), merge)), F.lit(0)), steps)))

    return _with(values, in_blocks)


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, match) of every leftmost non-overlapping match, from the texts between matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda match, gap: F.struct(
        match.alias("match"), F.length(gap).alias("gap"), F.length(match).alias("size")))
    return _with(pairs, lambda all_: F.zip_with(
        all_, _before(F.transform(all_, lambda p: p["gap"] + p["size"]), lambda a, b: a + b), lambda p, at: F.struct(
            (at + p["gap"]).alias("start"), (at + p["gap"] + p["size"]).alias("end"), p["match"].alias("match"))))


def _replaced(text: Column, spans: Column, by) -> Column:
    """``text`` with each of ``spans``, sorted by start, replaced by ``by(span, at)``; what lies before ``at`` is already replaced.

    The text is cut into blocks first, since finding a place in a long text means walking to it.
    """
    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
        return F.substring(near, start - first * BLOCK + 1, end - start)

    def joined(blocks: Column) -> Column:
        reached = _before(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        pieces = F.zip_with(spans, reached, lambda s, at: F.concat(
            F.when(s["start"] > at, cut(blocks, at, s["start"])).otherwise(""), by(s, at)))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(pieces, ""), cut(blocks, last, F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _with(blocks, joined)).otherwise(text)


def known_spans(text: Column) -> Column:
    """Spans of the known forms, by start and then in the order of FORMS."""
    none = F.array().cast(SPAN)

    def of_form(kind: int, name: str, pattern: str, group: int, least: int) -> Column:
        long_enough = lambda m: F.length(F.regexp_extract(m["match"], pattern, group)) >= least
        spans = F.transform(F.filter(_matches(text, pattern), long_enough), lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))
        return F.when(text.rlike(HINTS[name]), spans).otherwise(none)

    return F.sort_array(F.concat(*[of_form(kind, *form) for kind, form in enumerate(FORMS)]))


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any window of ``string``.

    The state holds the last characters and the sum of count * log2(count) over them; a step
    changes it by the character that enters and the one that leaves, at the same cost for any length.
    """
    gains = F.array(*[F.lit((n + 1) * log2(n + 1) - n * log2(max(n, 1))) for n in range(window)])

    def step(state: Column, char: Column) -> Column:
        last, full = state["last"], F.size(state["last"]) == window
        number = lambda c: F.size(last) - F.size(F.array_remove(last, c))
        first = F.get(last, F.lit(0))
        left = F.when(full, F.get(gains, number(first) - 1)).otherwise(0.0)
        others = number(char) - F.when(full & (first == char), 1).otherwise(0)
        return F.struct(F.concat(F.when(full, F.slice(last, 2, window)).otherwise(last), F.array(char)).alias("last"),
                        (state["sum"] - left + F.get(gains, others)).alias("sum"), lowest(state).alias("lowest"))

    def lowest(state: Column) -> Column:
        return F.when(F.size(state["last"]) == window, F.least(state["lowest"], state["sum"])).otherwise(state["lowest"])

    most = window * log2(window)
    start = F.struct(F.array().cast("array<string>").alias("last"), F.lit(0.0).alias("sum"), F.lit(most).alias("lowest"))
    return F.aggregate(F.split(string, ""), start, step, lambda state: (F.lit(most) - lowest(state)) / window)


def entropy_spans(text: Column, known: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of candidates with a window of high entropy, apart from allowed ones and known forms.

    Known forms begin with a character that candidates may hold, and end with one or where no candidate goes on.
    So a candidate overlaps a known form just if, with that form blotted out, it runs into the blot.
    """
    def suspicious(m: Column) -> Column:
        string = m["match"]
        limit = F.lit(LIMITS[-1][1])
        for pattern, bits in reversed(LIMITS[:-1]):
            limit = F.when(string.rlike(pattern), bits).otherwise(limit)
        free = ~F.contains(string, F.lit(TAKEN))
        listed = F.lit(False)
        for pattern in allowed:
            listed = listed | string.rlike(pattern)
        mixed = string.rlike("[0-9]") & string.rlike("[A-Za-z]")
        return F.when(free & mixed & ~listed, highest_entropy(string) >= limit).otherwise(False)

    blotted = _replaced(F.translate(text, TAKEN, " "), known, lambda s, at: F.repeat(
        F.lit(TAKEN), s["end"] - F.greatest(s["start"], at)))
    spans = F.transform(F.filter(_matches(blotted, CANDIDATE.replace("[", f"[{TAKEN}")), suspicious), lambda m: F.struct(
        m["start"].alias("start"), F.lit(len(FORMS)).alias("kind"), m["end"].alias("end")))
    return F.when(text.rlike("[0-9]") & text.rlike(CANDIDATE), spans).otherwise(F.array().cast(SPAN))


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the columns known_spans and secret_spans (known ones included)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = documents.withColumn("known_spans", known_spans(whole))
    return found.withColumn("secret_spans", F.sort_array(F.concat(
        "known_spans", entropy_spans(whole, F.col("known_spans")))))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(name) for name, *_ in FORMS], F.lit("entropy"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans are replaced once."""
    return _replaced(text, spans, lambda s, at: F.when(s["start"] >= at, mask).otherwise(""))
