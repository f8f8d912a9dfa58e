"""Near-duplicate documents by word shingles, found with SetSketch registers.

Every document's shingle set is summarised by registers: the minimum of
exponential random values over the set, truncated to exponentially spaced
steps.  Registers of a union are the element-wise maximum, so sketches merge,
and two sets agree in a register about as often as they overlap.  Documents that
agree in a whole band of registers are candidates.  The overlap of a candidate
pair is first estimated by maximum likelihood from both sketches and set sizes;
pairs that may reach the threshold are then confirmed on the full sets.

No group is expanded into all its pairs.  Documents with equal sets stand as one
node.  In a bucket each node is compared with the bucket's smallest node only, which
joins nearly every group.  Nodes of a bucket that still lie in different components are
then held against each other in blocks: a task counts the common shingles of two
blocks by matrix products and returns the links alone.

Defined results: a document without words links with nothing; rows that share a
doc_id count as one document; a row without doc_id links with nothing, has no
component and is kept.  Other columns of the input are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from farebox.llm.common import saved, text_slices
from farebox.llm.shingles import common, scramble, shingle_sets

SHINGLE_WORDS = 5
THRESHOLD = 0.75
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
#: Ratio of neighbouring register steps.
STEP = 1.005
#: Candidates whose estimate is lower than the threshold by this much are dropped; over five
#: standard deviations of the estimate at the threshold.
MARGIN = 0.2
#: Nodes that a task holds against as many others.
BLOCK = 128

_SEED = np.arange(1, REGISTERS + 1, dtype=np.uint64)
_FACTOR = scramble(_SEED) | np.uint64(1)
_SHIFT = scramble(_SEED + np.uint64(1 << 32))


def registers(members: np.ndarray) -> np.ndarray:
    """The sketch of a set of hashes: 16-bit registers, all 0 for the empty set."""
    low = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(members), 2048):
        low = np.minimum(low, (members[i:i + 2048, None] * _FACTOR + _SHIFT).min(axis=0))
    if not len(members):
        return np.zeros(REGISTERS, np.uint16)
    smallest = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0 ** 64)
    steps = np.floor(1 - np.log(np.maximum(smallest, 1e-300)) / np.log(STEP))
    return np.clip(steps + 2000, 1, 65535).astype(np.uint16)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sketched sets."""
    return np.maximum(a, b)


def estimated_overlap(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sketched sets, row by row.

    With u and v the shares of the two sizes, a register of the first set is the
    larger with probability p(u - v J), where p(x) = -log_step(1 - x (step - 1) / step).
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u
    p = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (STEP - 1) / STEP) / np.log(STEP)
    best, value = np.zeros(len(a)), np.full(len(a), -np.inf)
    for share in np.linspace(0, 1, 101):
        j = share * np.minimum(u / v, v / u)
        x, y = p(u - v * j), p(v - u * j)
        fit = more * np.log(x) + less * np.log(y) + same * np.log(np.maximum(1 - x - y, 1e-9))
        best, value = np.where(fit > value, j, best), np.maximum(fit, value)
    return best


SKETCHED = "doc_id long, n_shingles long, sum_1 long, sum_2 long, sketch binary"


def _sketch_batches(batches):
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for start, stop in text_slices(texts):
            sets = shingle_sets(texts[start:stop].to_pylist(), SHINGLE_WORDS)
            sums = np.array([(s.sum(dtype=np.uint64), scramble(s).sum(dtype=np.uint64)) for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [ids[start:stop], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                 pa.array([registers(s).tobytes() for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "sum_1", "sum_2", "sketch"])


def _band_batches(batches):
    for batch in batches:
        if not batch.num_rows:
            continue
        regs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS)
        key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(regs), 1))
        for i in range(ROWS):
            key = scramble(key * np.uint64(1 << 17) + regs[:, i::ROWS])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)),
                                          pa.array(key.reshape(-1).view(np.int64))], names=["node", "band"])


def _set_batches(batches):
    for batch in batches:
        for start, stop in text_slices(batch.column(1)):
            sets = shingle_sets(batch.column(1)[start:stop].to_pylist(), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[start:stop].cast(pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["node", "members"])


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    regs = [np.frombuffer(b"".join(x), dtype=np.uint16).reshape(-1, REGISTERS) for x in (a, b)]
    return pd.Series(estimated_overlap(*regs, size_a.to_numpy(float), size_b.to_numpy(float)))


@F.pandas_udf(LongType())
def _shared(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([common(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b)],
                     dtype="int64")


def _sets_of(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """node and members (its shingle hashes) for the documents named in ``nodes``."""
    return saved(documents.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                 .mapInArrow(_set_batches, "node long, members binary"))


def _links(pairs: DataFrame, sketches: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """The node pairs (a, b) that reach the threshold: first by estimate, then on the full sets."""
    side = lambda x: sketches.select(F.col("node").alias(x), F.col("sketch").alias(f"sketch_{x}"),
                                     F.col("n_shingles").alias(f"size_{x}"))
    near = saved(pairs.join(side("a"), "a").join(side("b"), "b")
                 .where(_estimate("sketch_a", "sketch_b", "size_a", "size_b") >= threshold - MARGIN)
                 .select("a", "b", "size_a", "size_b"))
    sets = _sets_of(near.select(F.col("a").alias("node")).union(near.select("b")).distinct(), documents)
    full = near.join(sets.select(F.col("node").alias("a"), F.col("members").alias("members_a")), "a") \
        .join(sets.select(F.col("node").alias("b"), F.col("members").alias("members_b")), "b") \
        .withColumn("shared", _shared("members_a", "members_b"))
    return saved(full.where(F.col("shared") >= threshold * (F.col("size_a") + F.col("size_b") - F.col("shared")))
                 .select("a", "b"))


def common_counts(a: list[np.ndarray], b: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of every set in ``a`` with every set in ``b``."""
    keys = [np.concatenate(x) for x in (a, b)]
    rows = [np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (a, b)]
    both = np.intersect1d(*keys)
    out = np.zeros((len(a), len(b)), np.float32)
    places = [np.searchsorted(both, k) for k in keys]
    held = [(p < len(both)) & (both[np.minimum(p, len(both) - 1)] == k) if len(both) else np.zeros(len(k), bool)
            for p, k in zip(places, keys)]
    for start in range(0, len(both), width):
        grids = []
        for x, p, r, h in zip((a, b), places, rows, held):
            here = h & (p >= start) & (p < start + width)
            grid = np.zeros((len(x), width), np.float32)
            grid[r[here], p[here] - start] = 1
            grids.append(grid)
        out += grids[0] @ grids[1].T
    return out.astype(np.int64)


def _crowd_links(crowd: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """Links between nodes of different components within each crowd.

    ``crowd`` has crowd (a component), node and component.  Blocks of nodes outside the crowd's own
    component meet each other and the blocks inside it; blocks inside do not meet.
    """
    inside = F.col("component") == F.col("crowd")
    place = F.row_number().over(Window.partitionBy("crowd", "inside").orderBy("node")) - 1
    rows = saved(crowd.withColumn("inside", inside).withColumn("block", F.floor(place / BLOCK)))
    blocks = rows.select("crowd", "inside", "block").distinct()
    a, b = blocks.where("not inside").select("crowd", F.col("block").alias("a")), blocks.toDF("crowd", "b_inside", "b")
    meetings = saved(a.join(b, "crowd").where("b_inside or b >= a"))
    meet = ["crowd", "a", "b_inside", "b"]
    first = rows.where("not inside").withColumnRenamed("block", "a").join(meetings, ["crowd", "a"])
    second = rows.select("crowd", F.col("inside").alias("b_inside"), F.col("block").alias("b"), "node", "component") \
        .join(meetings, ["crowd", "b_inside", "b"])
    both = first.select(*meet, "node", "component", F.lit(True).alias("first")).union(
        second.select(*meet, "node", "component", F.lit(False)))

    def compared(table: pa.Table) -> pa.Table:
        sides = []
        for side in (True, False):
            part = table.filter(pa.compute.equal(table["first"], side))
            sides.append((part["node"].to_numpy(), part["component"].to_numpy(),
                          [np.frombuffer(m, np.uint64) for m in part["members"].to_pylist()]))
        (x, of_x, sets_x), (y, of_y, sets_y) = sides
        shared = common_counts(sets_x, sets_y)
        sizes = np.array([len(s) for s in sets_x])[:, None] + np.array([len(s) for s in sets_y])[None, :]
        i, j = np.nonzero((shared >= threshold * (sizes - shared)) & (of_x[:, None] != of_y[None, :]))
        # One link from a node to each component is enough to join them.
        _, one = np.unique(np.column_stack([x[i], of_y[j]]), axis=0, return_index=True)
        return pa.table({"a": pa.array(x[i][one], pa.int64()), "b": pa.array(y[j][one], pa.int64())})

    sets = _sets_of(rows.select("node").distinct(), documents)
    return saved(both.join(sets, "node").groupBy(*meet).applyInArrow(compared, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node each linked node can reach.

    ``links`` has long columns a and b.  Every round hangs a node's larger neighbours, then
    its smaller ones, on the smallest neighbour, until each component is a star.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = saved(links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least).where("a > b").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        mark = now


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id reachable over links of at least ``threshold``.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = saved(documents.mapInArrow(_sketch_batches, SKETCHED))
    same_set = ["n_shingles", "sum_1", "sum_2"]
    linkable = rows.where("n_shingles > 0 and doc_id is not null")
    nodes = saved(linkable.groupBy(*same_set).agg(F.min("doc_id").alias("node")))
    sketches = saved(linkable.join(nodes.select("node"), F.col("doc_id") == F.col("node"), "left_semi")
                     .select(F.col("doc_id").alias("node"), "sketch", "n_shingles"))
    banded = sketches.select("node", "sketch").mapInArrow(_band_batches, "node long, band long")
    shared = banded.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last")) \
        .where("pivot < last").drop("last")
    members = saved(banded.join(shared, "band"))

    others = members.where("node <> pivot")
    links = _links(others.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), sketches, documents, threshold)
    found = saved(components(links))

    # Buckets whose nodes, the pivot apart, still belong to different components.
    others = others.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = others.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    crowd = others.join(mixed.select("band"), "band", "left_semi").join(
        found.toDF("pivot", "crowd"), "pivot", "left").select(F.coalesce("crowd", "pivot").alias("crowd"), "node", "component")
    found = components(links.union(_crowd_links(crowd.distinct(), documents, threshold)))

    return (rows.select("doc_id", *same_set).join(nodes, same_set, "left").join(found, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component", "node", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
