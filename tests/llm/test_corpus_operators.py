"""Mixing, sharding, packing, archives, chats and vector search on small tables."""

import gzip
import hashlib
import os
import random
import zlib
from base64 import b32encode

import numpy as np
import pandas as pd
import pytest

from farebox.llm import chat_examples, hash_shards, packing, source_mix, vector_graph, warc
from farebox.session import fresh_path

DOCUMENTS = "doc_id long, text string, source string"


def filled(sizes, weights, epochs=3):
    """Targets by handing out the excess again and again."""
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while open_ and left > 1e-9:
        total = sum(weights[s] for s in open_)
        share = {s: left * weights[s] / total for s in open_}
        left = 0.0
        for s in share:
            target[s] += share[s]
            if target[s] >= epochs * sizes[s]:
                left += target[s] - epochs * sizes[s]
                target[s] = float(epochs * sizes[s])
                open_.discard(s)
    return target


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(1)
    sources = ["b", "a", None, "é", "z", "c"]
    rows = [(i, " ".join(["word"] * rng.randrange(1, 30)), rng.choices(sources, [30, 1, 2, 9, 3, 1])[0]) for i in range(3000)]
    rows += [(None, None, "a"), (5000, "", None)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    got = source_mix.mix_report(df).collect()
    order = sorted((s for s in sources if s), key=str) + [None]
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in sources}
    target = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    source = {i: s for i, _, s in rows}
    for s in sources:
        own = [r for r in got if source[r.doc_id] == s]
        assert own[0].source_size == sizes[s] and own[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in own) - target[s]) <= 15
        assert all(r.taken <= 3 * r.size for r in own)
    assert sorted(map(str, got)) == sorted(map(str, source_mix.mix_report(df.repartition(5)).collect()))
    assert source_mix.mixed(df).where("text <> ''").count() == sum(r.taken // r.size for r in got if r.size)
    assert source_mix.mix_report(df.limit(0)).count() == 0


def test_heavier_documents_are_taken_more_often(spark):
    from pyspark.sql import functions as F
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("one").alias("text"), F.lit("s").alias("source"))
    drawn = source_mix.with_order(df, F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)).orderBy("draw").limit(5000)
    assert 0.70 < drawn.where("doc_id % 2 = 0").count() / 5000 < 0.80


def test_shards_fit_and_split_only_where_needed(spark):
    rows = [(i, "x" * (i % 97), "s") for i in range(3000)] + [(-1, "same", "s")] * 2000 + [(-2, "y" * 5000, "s"), (None, None, "s")]
    got = hash_shards.shards(spark.createDataFrame(rows, DOCUMENTS), 2000).collect()
    assert len(got) == len(rows)
    held = {}
    for r in got:
        held.setdefault(r.shard, []).append(r.n_bytes)
        assert len(r.shard) == r.depth
    assert all(sum(b) <= 2000 or len(b) == 1 for b in held.values())
    assert all(r.shard_bytes == sum(held[r.shard]) for r in got)
    prefix = lambda bits: sum(sum(b) for s, b in held.items() if s.startswith(bits))
    assert all(prefix(s[:-1]) > 2000 for s in held if s)
    assert hash_shards.shards(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_encoder_gives_the_tokenizer_ids():
    from tokenizers import Tokenizer

    path, rng = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", random.Random(12)
    pieces = ["<|endoftext|>", "  ", "\n", "\t", "\u3000", "\u00a0", "'re", "'S", "é", "e\u0301", "１２", "½", "\0", "😀", "\u200d", "İ", "-", "tram", "Stop"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(2000)]
    texts += ["".join(map(chr, rng.choices([*range(0xD800), *range(0xE000, 0x11000)], k=200))) for _ in range(50)]
    with open(path, encoding="utf-8") as file:
        encode = packing.Encoder(file.read())
    tokenizer = Tokenizer.from_file(path)
    for text in [*texts, " " * 1_010_000 + "a", "x" * 30_000]:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_ids_and_fills_sequences(spark):
    from tokenizers import Tokenizer

    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(2)
    rows = [(i, "".join(rng.choices("ab é\n<|endoftext|>'s 12", k=rng.randrange(300))), "s") for i in range(300)]
    rows += [(1000, None, "s"), (1001, "", "s"), (1002, "long text " * 2000, "s"), (1003, "same", "s"), (1003, "same", "s")]
    rows += [(1004, "one<|endoftext|>two", "s"), (1005, " " * 1_010_000, "s"), (1006, "\n" * 1_010_000, "s")]
    df = spark.createDataFrame(rows, DOCUMENTS)
    got = packing.pack_documents(df, f"{folder}/byte_bpe_50k.json", 256).collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    expected = []
    for i, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        expected += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(expected)
    check_places(got, 256)
    assert packing.pack_documents(df.limit(0), f"{folder}/byte_bpe_50k.json").count() == 0


def check_places(rows, capacity):
    end, total = {}, 0
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
        total += r.length
    assert max(end.values()) <= capacity
    return len(end), total


def test_sweeps_equal_best_fit_one_by_one():
    rng = random.Random(3)
    for _ in range(30):
        lengths = sorted((rng.randrange(1, 101) for _ in range(rng.randrange(1, 400))), reverse=True)
        gaps = []
        for n in lengths:
            fit = min((g for g in gaps if g >= n), default=None)
            if fit is not None:
                gaps.remove(fit)
            gaps.append((fit or 100) - n)
        plan = packing.sweeps({n: lengths.count(n) for n in set(lengths)}, 100)
        used = {}
        for length, _, pieces, sequence, each, _ in plan:
            for p in range(pieces):
                used[sequence + p // each] = used.get(sequence + p // each, 0) + length
        assert sorted(100 - u for u in used.values()) == sorted(gaps)


def test_archives_round_trip(spark):
    pages = [(3, "http://a.b/x?y=1", "same"), (1, None, "same"), (2, "http://a.b/", "WARC/1.1\r\n\r\n<p>é\r\n\r\n"), (9, "u", None),
             (4, "u", ""), (None, "u", "lone"), (7, "u", "z" * 200_000)]
    path = fresh_path(spark, "archives")
    warc.write_captures(spark.createDataFrame(pages, "key long, url string, payload string"), path)
    captures = warc.read_captures(spark, path).collect()
    assert len(captures) == len(pages) and all(c.request and c.metadata for c in captures)
    held = {bytes(c.response.payload).decode() for c in captures if c.response.type == "response"}
    assert held == {p or "" for _, _, p in pages}
    got = {r.key: r for r in warc.capture_report(warc.read_captures(spark, path)).collect()}
    for key, _, payload in pages:
        data = (payload or "").encode()
        assert got[key].payload_bytes == len(data)
        assert got[key].payload_digest == b32encode(hashlib.sha1(data).digest()).decode()
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {3: 1, 9: 4}


def test_reading_goes_on_after_damage():
    """The records are made up; one states a wrong length, and the compressed archive breaks off."""
    record = lambda kind, text, length=None: f"WARC/1.1\r\nWARC-Type: {kind}\r\nContent-Length: {length or len(text)}\r\n\r\n{text}\r\n\r\n".encode()
    good = [record("response", "WARC/ one\r\n\r\n"), record("metadata", ""), record("revisit", "x" * 300_000)]
    read = lambda data: [(fields["warc-type"], len(block)) for fields, block in warc.parse(data)]
    whole = [("response", 13), ("metadata", 0), ("revisit", 300_000)]
    assert read(b"".join(good)) == read(b"".join(map(gzip.compress, good))) == whole
    for wrong in ("9999999", "3", "many"):
        bad = record("response", "some text", wrong)
        assert read(good[0] + bad + good[1] + good[2]) == [whole[0], ("damaged", len(bad) - 4), *whole[1:]]
    assert read(b"".join(map(gzip.compress, good))[:-200]) [:2] == whole[:2]


def test_chats_read_back(spark):
    # Made-up turns that hold markers, escapes and odd roles.
    turns = [(1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "<\\|im_sep|> ok"), (1, 2, "assistant", None), (1, 3, "user", "bye<"),
             (2, 0, "user", "alone"), (3, 1, "assistant", "x\n"), (3, 0, "system<|im_sep|>", "|"), (None, 0, None, "é"), (4, 0, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_examples.chat_examples(df)
    assert examples.count() == 3 + 1 + 1 + 1 + 1
    got = {r.conv_id: r for r in chat_examples.read_back(examples).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: t[1])
        assert [tuple(t) for t in got[conv].turns] == [(t[2] or "", t[3] or "") for t in own]
        assert got[conv].loss == "".join(t[3] or "" for t in own if t[2] == "assistant")
    assert chat_examples.chat_digest(df.limit(0)).count() == 0


def test_nearest_vectors_against_all(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(0, 12, 1500)] + 0.4 * rng.normal(size=(1500, 16))) * rng.uniform(0.5, 2, (1500, 1))
    rows = [(i, [float(np.float32(v)) for v in r]) for i, r in enumerate(x)]
    rows += [(2000 + i, rows[40][1]) for i in range(60)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [])]
    df = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    got = vector_graph.nearest(df, df.id % 20 == 0, 20).collect()
    ids, v = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r.rank] = r
    assert set(found) == {i for i in ids if i % 20 == 0}
    hits = 0
    for q, ranks in found.items():
        s = v @ v[ids == q][0]
        order = [i for i in np.lexsort((ids, -s.round(9))) if ids[i] != q][:20]
        assert sorted(ranks) == list(range(1, 21))
        assert all(r.score == pytest.approx(s[ids == r.vec_id][0]) for r in ranks.values())
        hits += len({ids[i] for i in order} & {r.vec_id for r in ranks.values()})
    assert hits / (20 * len(found)) > 0.95
    few = vector_graph.nearest(df.where("id < 3"), df.id == 0, 20).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert vector_graph.nearest(df.limit(0), df.id == 0).count() == 0


@pytest.mark.parametrize("number", [3_000, 12_000])
def test_nearest_vectors_in_many_cells(spark, number):
    """Vectors without clusters, in 30 and 120 cells: the graph has to find most neighbours across cells."""
    x = np.random.default_rng(number).normal(size=(number, 48)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1)[:, None]
    df = spark.createDataFrame(pd.DataFrame({"id": np.arange(number), "vector": list(x)}))
    got = vector_graph.nearest(df, df.id % 60 == 0, 20).toPandas()
    found = {q: set(own.vec_id) for q, own in got.groupby("query_id")}
    products = x[::60] @ x.T
    products[np.arange(len(products)), np.arange(0, number, 60)] = -1
    true = np.argsort(-products, axis=1)[:, :20]
    recall = np.mean([len(found[60 * i] & set(own)) / 20 for i, own in enumerate(true.tolist())])
    assert recall >= 0.9, recall
