"""Packing of tokenized documents into training sequences, best fit first.

A document is its token ids and a closing separator.  Documents longer than a
sequence are cut into full pieces, the remainder coming first; nothing else is
cut.  Pieces then go, longest first, into the open sequence whose gap exceeds
them least.

The packing runs in sweeps.  One sweep takes all pieces of one length and hands
them to the gaps that succeed this length in size order; pieces that compete for
a gap are served by their rank, and the gaps shrink before the next sweep.  Pieces
of one length are alike, and so are gaps of one size, so the sweeps work on counts:
their input is one count per length and their outcome a table of rank ranges, both
bounded by the sequence length whatever the corpus size.  Ranking the pieces
and giving each its place is done by distributed joins.

Defined results: a null or empty text is a document of the separator alone; repeated
rows are packed once each; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import json
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import saved

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: How a byte-level tokenizer file writes each byte: printable Latin-1 signs as themselves, others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in PRINTABLE} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: What such a tokenizer splits a text into before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Token ids of texts by a byte-level tokenizer file, without special tokens added.

    Texts are encoded by tiktoken, several times as fast; the few that it refuses, such as those with very long
    runs of blanks, by the tokenizers library, which gives the same ids.
    """

    def __init__(self, description: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.slow = Tokenizer.from_str(description)
        content = json.loads(description)
        if (content["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("only files of byte-level tokenizers can be read")
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(map(BYTE_OF.get, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # The batch call is the one that leaves out character offsets, which are not needed here.
            return np.array(self.slow.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


def pieces(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every document: its place in the document, length and id checksum.

    ``tokenizer_path`` names the tokenizer's JSON file; its content travels with the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        description = file.read()

    def cut(batches):
        encode = Encoder(description)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(SEPARATOR)).astype("<u4")
                n = len(ids)
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def sweeps(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, longest first, each in the tightest open gap.

    Returns (length, rank, pieces, sequence, each, offset): pieces number ``rank`` and on of this
    length fill the sequences from ``sequence`` on, ``each`` to a sequence, the first at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {capacity: []}  # by size: runs of (first sequence, number)
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            size = min((g for g, runs in gaps.items() if g >= length and runs), default=None)
            each = (size or capacity) // length
            if size is None:
                size, number = capacity, -(-left // each)
                gaps.setdefault(size, []).append((opened, number))
                opened += number
            sequence, number = gaps[size].pop()
            full = min(number, left // each)
            if full:
                placed.append((length, rank, full * each, sequence, each, capacity - size))
                gaps.setdefault(size - each * length, []).append((sequence, full))
                rank, left = rank + full * each, left - full * each
            if full < number and left:  # fewer than ``each`` remain: they share one sequence
                placed.append((length, rank, left, sequence + full, left, capacity - size))
                gaps.setdefault(size - left * length, []).append((sequence + full, 1))
                full, left = full + 1, 0
            if full < number:
                gaps[size].append((sequence + full, number - full))
    return placed


def packed(cut: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``cut`` (rows with a length) with the sequence_id and offset of each row."""
    spark = cut.sparkSession
    # A third of all pieces may share one length: ranks are taken within slices of each length.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = saved(cut.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices))))
    sizes = cut.groupBy("length", "slice").agg(F.count("*").alias("number"))
    before = sizes.withColumn("before", F.coalesce(F.sum("number").over(
        Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    counts = {r["length"]: r["number"] for r in sizes.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    plan = spark.createDataFrame(sweeps(counts, capacity), "length long, rank long, pieces long, sequence long, "
                                                           "each long, place long")
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = cut.withColumn("within", within).join(before.drop("number"), ["length", "slice"]) \
        .withColumn("own", F.col("before") + F.col("within") - 1).drop("before", "within", "slice")
    # The plan's size depends on the capacity only, so it may be sent to every task.
    at = F.col("own") - F.col("rank")
    return (ranked.join(F.broadcast(plan), "length").where((at >= 0) & (at < F.col("pieces")))
            .withColumn("sequence_id", F.col("sequence") + F.floor(at / F.col("each")))
            .withColumn("offset", F.col("place") + at % F.col("each") * F.col("length"))
            .drop("own", "rank", "pieces", "sequence", "each", "place"))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id, offset for every piece of ``documents``."""
    return packed(pieces(documents, tokenizer_path, capacity), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
