"""Repeated passages, vector codes and lexical search against plain versions on small tables."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from farebox.llm import lexical_search, repeated_passages, vector_codes


def cut(rows):
    """doc_id to the bytes that stay and the removed runs, window by window."""
    first, out = {}, {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) != i:
                gone[at:at + 50] = b"\1" * 50
        runs = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        out[i] = bytes(c for c, x in zip(data, gone) if not x), runs
    return out


def passages():
    rng = random.Random(3)
    words = ["tram", "stop", "é", "late", "night", "bus", "河", "rail", "x" * 30]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(n) for n in (8, 12, 30, 200)]
    rows = [(i, text(rng.randrange(30)) + rng.choice(shared) + text(rng.randrange(30))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "short"), (503, " " * 3000), (504, "a" + " " * 400), (505, shared[3]),
             (506, shared[3]), (None, shared[3]), (-4, shared[2][:50]), (507, shared[2][:49]), (508, "ab" * 900)]
    rng.shuffle(rows)
    return rows


def check_passages(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "'own' as kept_by", "text")
    got = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in repeated_passages.without_repeats(df).collect()}
    assert got == cut(rows)


def test_passages_of_earlier_documents_are_removed(spark):
    check_passages(spark, passages())


def test_passages_do_not_depend_on_how_texts_are_dealt(monkeypatch):
    for name, size in (("TOGETHER", 900), ("HELD", 100)):
        monkeypatch.setattr(repeated_passages, name, size)
    rows = passages()
    data = [(i or 0, 1, t.encode()) for i, t in rows if len((t or "").encode()) >= 50]

    def received(sender, receiver, *columns):
        batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["owner", "mark", "text", "digits"][:len(columns)])
        sent = pa.Table.from_batches(list(sender(7)(iter([batch]))))
        assert len(sent["part"].unique()) == 7
        for part in range(7):
            for out in receiver(iter(sent.filter(pa.compute.equal(sent["part"], part)).to_batches())):
                yield from zip(*[c.to_pylist() for c in out.columns])

    digits = {i: [] for i, _, _ in data}
    for owner, _, own in received(repeated_passages._digit_sender, repeated_passages._receive_digits, *zip(*data)):
        digits[owner].append(own)
    covered = {i: bytearray(len(t)) for i, _, t in data}
    lists = pa.array([digits[i] for i, _, _ in data], pa.list_(pa.int32()))
    for owner, _, start, stop in received(repeated_passages._sender, repeated_passages._receive, *zip(*data), lists):
        covered[owner][start:stop] = b"\1" * (stop - start)
    expected = cut([(i, t.decode()) for i, _, t in data])
    assert {i: [m.span() for m in re.finditer(b"\1+", bytes(c))] for i, c in covered.items()} == {i: r for i, (_, r) in expected.items()}


def test_rows_of_one_document_take_nothing_from_each_other(spark):
    text = "the same long sentence about the last tram of the night " * 2
    df = spark.createDataFrame([(1, text), (1, text), (1, "x" + text), (2, text)], "doc_id long, text string")
    got = repeated_passages.without_repeats(df).collect()
    assert sorted(len(r.kept) for r in got) == [0, len(text), len(text), len(text) + 1]
    assert repeated_passages.without_repeats(df.limit(0)).count() == 0


def plain_codes(rows):
    """Codebooks, codes and errors by comparing every part with every entry."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    length = len(kept[0][1]) // 8
    parts = {i: [[math.floor(4096 * x) for x in v[k * length:(k + 1) * length]] for k in range(8)] for i, v in kept}
    books = [[parts[i][k] for i, _ in kept[:16]] for k in range(8)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))
    for _ in range(6):
        for k in range(8):
            near = {}
            for p in parts.values():
                near.setdefault(nearest(p[k], books[k])[1], []).append(p[k])
            books[k] = [[sum(c) // len(near[j]) for c in zip(*near[j])] if j in near else e for j, e in enumerate(books[k])]
    found = {i: [nearest(p[k], books[k]) for k in range(8)] for i, p in parts.items()}
    return books, {i: ("".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_equal_full_comparison(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(24)]) for i in range(300)]
    rows += [(400 + i, rows[i % 3][1]) for i in range(20)] + [(-1, [0.0] * 24), (-2, [-0.5] * 24), (-3, None)]
    rows += [(600, [float("nan")] + [0.0] * 23), (601, [None] + [0.0] * 23), (602, [float("inf")] + [0.0] * 23)]
    df = spark.createDataFrame([(i, v, "tag") for i, v in rows], "id long, vector array<double>, code_of string").repartition(5)
    books, expected = plain_codes(rows)
    got = vector_codes.trained_codebooks(df)
    assert got.tolist() == books
    assert {r.id: (r.code, r.error) for r in vector_codes.encoded(df, got).collect()} == expected


def test_codes_of_few_odd_and_no_vectors(spark):
    schema = "id long, vector array<float>"
    few = spark.createDataFrame([(1, [1.0] * 8), (2, [1e30] * 8), (3, [1.0] * 16), (3, []), (None, [0.5] * 8)], schema)
    books = vector_codes.trained_codebooks(few)
    assert books.shape == (8, 3, 1)
    assert {r.id for r in vector_codes.encoded(few, books).collect()} == {1, 2, None}
    for none in (few.limit(0), few.selectExpr("id", "cast(null as array<float>) as vector")):
        assert vector_codes.encoded(none, vector_codes.trained_codebooks(none)).count() == 0


def test_nearest_entry_takes_the_first_of_equals():
    rng = np.random.default_rng(1)
    parts, book = rng.integers(-3, 4, (4000, 4)), rng.integers(-3, 4, (16, 4))
    distance = ((parts[:, None] - book) ** 2).sum(axis=2)
    index, best = vector_codes.nearest_entries(parts, book)
    assert (index == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def plain_ranks(documents, items):
    pattern = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda text: pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    counts = {i: Counter(terms(t)) for i, t in documents}
    number, total = sum(c.total() > 0 for c in counts.values()), sum(c.total() for c in counts.values())
    holders = Counter(t for c in counts.values() for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * c.total() * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        out[item] = [(i, -s) for s, i in sorted(scores)[:10]]
    return {k: v for k, v in out.items() if v}


@pytest.mark.parametrize("tree", [4096, 90])
def test_search_equals_scoring_all_documents(spark, monkeypatch, tree):
    monkeypatch.setattr(lexical_search, "TREE", tree)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["Tram", "É", "été", "İ", "7"]
    text = lambda n: rng.choice([" ", "-", "_"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    documents = [(i, text(rng.randrange(1, 80))) for i in range(700)]
    documents += [(1000 + i, documents[5][1]) for i in range(15)] + [(2000, None), (2001, ""), (2002, "..."), (2003, text(5000))]
    items = [(i, text(rng.randrange(1, 25))) for i in range(12)] + [(50, None), (51, "unseen"), (52, documents[5][1])]
    got = {}
    rows = lexical_search.best_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
                                         spark.createDataFrame(items, "item_id long, text string"))
    for r in rows.orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(got[r.item_id])
    assert got == plain_ranks(documents, items)


def test_search_in_blocks_of_queries_and_without_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 3)
    documents = spark.createDataFrame([(1, "late tram"), (2, "night bus"), (None, "late bus")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "late bus"), (2, "tram night"), (3, "bus"), (3, "tram")], "item_id long, text string")
    got = lexical_search.best_documents(documents, items).where("rank = 1").orderBy("item_id").collect()
    assert [(r.item_id, r.doc_id) for r in got] == [(1, None), (2, 1), (3, 1)]
    assert lexical_search.best_documents(documents.limit(0), items).count() == 0
    assert lexical_search.best_documents(documents, items.limit(0)).count() == 0
