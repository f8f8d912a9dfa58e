"""Near duplicates, fingerprints, secrets and toxicity against brute force on small texts."""

import itertools
import random
import re
import string
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import fingerprints, near_duplicates, secrets, toxicity
from farebox.llm.shingles import common, shingle_sets

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(rng, n, vocabulary=3000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def true_set(text):
    w = WORDS.findall((text or "").translate(LOWER))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def true_components(rows):
    sets = {i: true_set(t) for i, t in rows if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        before = dict(label)
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
        if label == before:
            return sets, label


@pytest.fixture(scope="module")
def copies():
    """Texts with exact copies, chains of edits, and odd rows."""
    rng = random.Random(5)
    rows = []
    for family in range(12):
        text = words(rng, rng.choice([3, 8, 60, 200]))
        for _ in range(8):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, len(text) // 40)):
                text[rng.randrange(len(text))] = f"new{rng.randrange(9999)}"
    rows += [None, "", "  \t\n", "One two", "one\ttwo", "é É x y z", "w " * 30_000]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return list(zip(order, rows))


def test_near_duplicates_match_brute_force(spark, copies):
    df = spark.createDataFrame([(*r, "x") for r in copies], "doc_id long, text string, node string").repartition(7)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(df).collect()}
    sets, label = true_components(copies)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == label
    assert all(r.kept == (i == label[i]) for i, r in got.items())


def test_near_duplicates_of_odd_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (1, "A B C D E F")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == [
        (-1, -1, True), (1, 1, True), (3, 1, False), (3, 1, False)]
    assert near_duplicates.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_estimate_is_close_and_sketches_merge():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2 ** 63, 3000).astype(np.uint64)
    a, b = np.unique(pool[:2000]), np.unique(pool[500:])
    x, y = near_duplicates.registers(a), near_duplicates.registers(b)
    guess = near_duplicates.estimated_overlap(x[None], y[None], np.array([2000.0]), np.array([2500.0]))[0]
    assert abs(guess - 0.5) < 0.2
    assert (near_duplicates.merged(x, y) == near_duplicates.registers(np.union1d(a, b))).all()


def test_shingle_sets_count_like_word_tuples(copies):
    texts = [t for _, t in copies]
    sets = shingle_sets(texts)
    for (i, s), (j, t) in [((i, texts[i]), (j, texts[j])) for i in range(0, len(texts), 7) for j in range(0, len(texts), 5)]:
        assert common(sets[i], sets[j]) == len(true_set(s) & true_set(t))


def test_fingerprints_estimate_and_merge(spark):
    rng = random.Random(2)
    base = words(rng, 4000, 10 ** 6)
    rows = [(0, " ".join(base), " ".join(base[:2000])), (1, None, ""), (2, "a b c d e f", "A b c d e f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, other string")
    got = {r.doc_id: r for r in fingerprints.with_fingerprints(df, "text", "other").select(
        "*", fingerprints.resemblance("text", "other").alias("like"), fingerprints.containment("other", "text").alias("within"),
        fingerprints.distinct_shingles("text").alias("number"), fingerprints.merged("text", "other").alias("both")).collect()}
    assert abs(got[0].like - 0.5) < 0.15 and got[0].within > 0.7 and abs(got[0].number - 3996) < 1300
    assert got[0].both == got[0].text
    assert (got[1].text, got[1].like, got[1].number) == ("", 1.0, 0.0)
    assert got[2].text == got[2].other and got[2].number == 2


# Made up for these tests: no credential here was ever valid.
SECRETS = ["secret=token:abcdefgh password='x' API_KEY: abc.def-g", "AKIA" + "A" * 16 + "AKIA", "é secret = \"zzzzzzz\"",
           None, "", "a1" * 3000, "token=token=token= passwd:'123456' AKIA123 " + "0f" * 12, "k Zx9Kq2LmP0vR7tYb3NwE8sHd .",
           "see 123e4567-e89b-12d3-a456-426614174000 and zzzzzzzzzzzzzzzzzzzzzzzz1"]


def base_spans(text):
    forms = [("assign", r"(?ai:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", 2, 6),
             ("access", r"(AKIA[A-Z0-9]+)", 1, 20), ("hex", r"([0-9a-f]+)", 1, 24)]
    found = [(m.start(), k, m.end()) for k, (_, p, g, n) in enumerate(forms) for m in re.finditer(p, text or "") if len(m[g]) >= n]
    return ",".join(f"{forms[k][0]}:{a}:{b}" for a, k, b in sorted(found))


def test_secrets_match_patterns_and_entropy(spark):
    df = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    found = secrets.find_secrets(df).select("doc_id", secrets.listed(F.col("known_spans")).alias("known"), secrets.listed(
        F.col("secret_spans")).alias("all"), secrets.masked(F.col("text"), F.col("secret_spans")).alias("masked"))
    got = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(SECRETS):
        assert got[i].known == base_spans(text)
    assert got[7].all == "entropy:2:26" and got[7].masked == "k [SECRET] ."
    assert got[8].all == "" and got[8].masked == SECRETS[8] and got[3].masked is None


def test_highest_entropy_equals_every_window(spark):
    rng = random.Random(3)
    strings = ["".join(rng.choices("abcdefgh01", k=n)) for n in (20, 21, 35, 64)]
    got = spark.createDataFrame([(s,) for s in strings], "s string").select(secrets.highest_entropy(F.col("s"))).collect()
    for s, (value,) in zip(strings, got):
        windows = [np.array([s[i:i + 20].count(c) / 20 for c in set(s[i:i + 20])]) for i in range(len(s) - 19)]
        assert value == pytest.approx(max(-(p * np.log2(p)).sum() for p in windows))


def test_secrets_in_very_long_strings(spark):
    """The strings are made up: words joined by signs, the same with a mixed end, and random letters and digits."""
    noise = "".join(random.Random(5).choices("ABCDEFGHabcdefgh01234567+/", k=200_000))
    texts = ["a-" * 50_000 + "b", "a-" * 50_000 + "c1", "see " + noise]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    got = dict(secrets.find_secrets(df).select("doc_id", secrets.listed(F.col("secret_spans"))).collect())
    assert got == {0: "", 1: "", 2: "entropy:4:200004"}
    assert time.monotonic() - began < 60


def test_allowed_words_joined_by_signs():
    plain = re.compile(r"^[A-Za-z]*([-_/=+]+[A-Za-z]*|[-_/=+]+[0-9]+)*$")
    for n in range(7):
        for text in map("".join, itertools.product("a1-", repeat=n)):
            assert bool(re.search(secrets.ALLOWED[1], text)) == bool(plain.search(text))


def test_toxicity_on_held_out_texts(spark):
    """The insults are invented words; half of the held-out ones have letters put in."""
    rng = random.Random(4)
    insults = ["grumblok", "snorvitz", "plimfart"]

    def text(toxic, twist=False):
        w = words(rng, 40, 500)
        if toxic:
            bad = rng.choice(insults)
            w[rng.randrange(40)] = bad[:3] + rng.choice("xy.") + bad[3:] if twist else bad
        return " ".join(w)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(labelled, labelled)
    fresh = [(i, text(i % 2, i % 4 == 1), i % 2) for i in range(200)] + [(200, None, 0), (201, "", 0)]
    got = toxicity.scored(spark.createDataFrame(fresh, "doc_id long, text string, label int"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got) and all(r.score < 0.5 for r in got if r.doc_id >= 200)


def test_toxicity_of_stretched_and_spaced_insults(spark):
    """The insults are invented words; none is written plainly in the scored texts."""
    rng = random.Random(6)
    insults = ["grumblok", "snorvitz", "plimfart"]
    rows = [(i, " ".join(words(rng, 40, 500) + [rng.choice(insults)] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(labelled, labelled)
    forms = [w[:2] + "x" + w[2:5] + "y" + w[5:] for w in insults] + [w[:2] + "x" + w[2:4] + "y" + w[4:6] + "q" + w[6:] for w in insults]
    forms += [" ".join(w) for w in insults] + [". ".join(w) for w in insults]
    texts = [" ".join(words(rng, 40, 500) + [form]) for form in forms] + [" ".join(words(rng, 40, 500)) for _ in forms]
    got = toxicity.scored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert {r.doc_id for r in got if r.score >= 0.5} == set(range(len(forms)))


def plain_sequences(word):
    """Every three letters within the span, with the weight of their closest place."""
    best = {}
    for a, x in enumerate(word):
        for b in range(a + 1, min(a + toxicity.SPAN - 1, len(word))):
            for c in range(b + 1, min(a + toxicity.SPAN, len(word))):
                key = x, word[b], word[c]
                best[key] = max(best.get(key, 0), toxicity.DECAY ** (c - a - 2))
    return best


def test_sequences_of_words_of_any_length(monkeypatch):
    monkeypatch.setattr(toxicity, "LETTERS_TOGETHER", 50)
    rng = random.Random(9)
    given = ["ab", "tram", "aaaa", *("".join(rng.choices("abcdef", k=n)) for n in (7, 60, 400))]
    got = {}
    for word, sequence, weight in zip(*toxicity.sequences(given)):
        letters = tuple(chr(96 + sequence // 64 ** k % 64) for k in (2, 1, 0))
        got.setdefault(word, {})[letters] = pytest.approx(weight)
    assert got == {i: plain_sequences(w) for i, w in enumerate(given) if len(w) > 2}


def test_labelled_sample_is_bounded_and_stable(spark):
    documents = spark.createDataFrame([(i, f"text {i}") for i in range(200)] + [(7, "again"), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150, 400)] + [(7, 1), (8, None)], "doc_id long, label int")
    got = toxicity.labelled_sample(documents, labels, 10).collect()
    assert sorted(r.label for r in got) == [0] * 10 + [1] * 10 and {r.doc_id for r in got} <= {7, *range(150, 200)}
    assert sorted(got) == sorted(toxicity.labelled_sample(documents.repartition(7), labels, 10).collect())


def test_toxicity_without_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, label int")
    model = toxicity.fit(empty, empty)
    assert toxicity.scored(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first().score < 0.5


def test_secrets_with_very_many_matches(spark):
    """The secrets are made up; a text of 100,000 of them takes seconds, and every span is where plain search finds it."""
    rng = random.Random(8)
    parts = ["token=abc123", "é secret: 'x'", "AKIA" + "Q7" * 9, "0f" * 13, "\x01", "k Zx9Kq2LmP0vR7tYb3NwE8sHd", "passwd=" + "0f" * 12 + "."]
    texts = [" ".join(rng.choices(parts, k=n)) for n in (1, 17, 700)] + ["token=abc123 " * 100_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    got = secrets.find_secrets(df).select(secrets.listed(F.col("known_spans")), secrets.listed(F.col("secret_spans")), secrets.masked(
        F.col("text"), F.col("secret_spans")), "doc_id").collect()
    assert time.monotonic() - began < 60
    for known, every, masked, i in got:
        assert known == base_spans(texts[i])
        spans = sorted((int(a), int(b)) for _, a, b in (s.split(":") for s in every.split(",") if s))
        plain, at = "", 0
        for a, b in spans:
            plain += texts[i][at:a] + "[SECRET]" if a >= at else ""
            at = max(at, b)
        assert masked == plain + texts[i][at:]
        entropy = {(m.start(), m.end()) for m in re.finditer(parts[5][2:], texts[i])}
        assert entropy == {tuple(map(int, s.split(":")[1:])) for s in every.split(",") if s.startswith("entropy")}
