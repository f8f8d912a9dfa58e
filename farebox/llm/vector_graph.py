"""Nearest vectors by inner product, over a neighbour graph grown by NN-descent.

Every vector keeps its ``DEGREE`` nearest known neighbours.  A first graph compares
vectors that share a near pivot, one of many randomly chosen vectors; the cells around
pivots have about the same size in every table.  Then neighbours of a
vector are introduced to each other, since they are likely neighbours themselves, and each
keeps the best it has met; this repeats until hardly any list changes.  A query walks the
graph: it expands the best vectors it has found until none of their neighbours is better.

Vectors get one more coordinate that makes all norms equal, so that the largest inner
product is also the smallest angle; it is 0 in queries and leaves their products as they are.

No list grows with the data: a vector introduces at most ``DEGREE`` neighbours and ``DEGREE``
vectors that chose it.  Equal vectors are one node of the graph, whatever their number.

Defined results: vectors that are null, empty or zero or hold null or non-finite components take no
part; of rows that share an id, one vector counts; a table with fewer vectors gives fewer neighbours.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import saved

DEGREE = 30
#: Times that new pivots are drawn for the first graph.
DRAWS = 3
#: Vectors per pivot, and the cells that a vector joins: of its NEAR nearest regions, the NEAR nearest pivots of each.
PER_PIVOT = 100
NEAR = 3
#: Neighbours that a vector takes from one cell, and the most vectors that are compared at once.
PER_CELL = 15
CELL = 8192
#: The graph is done when a round replaces less than this share of all neighbours.
SETTLED = 0.02
#: Best vectors that a query keeps while it walks.
BEAM = 40
GRAPH = "node long, ids array<long>, near array<float>"


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float32)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _best(ids: np.ndarray, near: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` nearest of the distinct ids; ties go to the smaller id."""
    ids, first = np.unique(ids, return_index=True)
    near = near[first]
    order = np.lexsort((ids, -near))[:size]
    return ids[order], near[order]


def _lists(nodes, ids, near) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(ids, pa.list_(pa.int64())),
                                       pa.array(near, pa.list_(pa.float32()))], names=["node", "ids", "near"])


def _nearest_places(products: np.ndarray, size: int) -> np.ndarray:
    """Columns of the ``size`` largest products of each row, in any order."""
    size = min(size, products.shape[1])
    return np.argpartition(-products, size - 1, axis=1)[:, :size] if size else np.zeros((len(products), 0), int)


def _within(ids: np.ndarray, x: np.ndarray, size: int):
    """Ids, neighbour ids and products of all ``ids`` compared with each other."""
    for first in range(0, len(ids), 512):
        near = x[first:first + 512] @ x.T
        near[np.arange(len(near)), first + np.arange(len(near))] = -np.inf
        top = _nearest_places(near, min(size, len(ids) - 1))
        yield ids[first:first + 512], ids[top], np.take_along_axis(near, top, axis=1)


def _kind(vectors: DataFrame) -> str:
    """The type that holds the vectors exactly: floats as they are, other numbers as doubles."""
    given = vectors.schema["vector"].dataType.simpleString()
    return given if given == "array<float>" else "array<double>"


def graph_nodes(vectors: DataFrame, members: int) -> DataFrame:
    """Distinct vectors (id, vector) as node (their smallest id), vector and up to ``members`` smallest ids."""
    whole = vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast(_kind(vectors)).alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    same = ["hash_1", "hash_2"]
    keyed = whole.select("id", F.xxhash64("vector").alias("hash_1"), F.xxhash64(F.lit(1), "vector").alias("hash_2"))
    groups = keyed.withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("id"))) \
        .where(F.col("place") <= members).groupBy(*same).agg(F.min("id").alias("node"), F.array_sort(F.collect_set("id")).alias("members"))
    return whole.join(groups.drop(*same), F.col("id") == F.col("node")).drop("id").dropDuplicates(["node"])


def _with_equal_norms(nodes: DataFrame) -> DataFrame:
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    nodes = nodes.withColumn("square", square)
    longest = nodes.agg(F.max("square")).first()[0] or 0.0
    rest = F.array(F.sqrt(F.greatest(longest - F.col("square"), F.lit(0.0)))).cast(_kind(nodes))
    return nodes.withColumn("vector", F.concat("vector", rest)).drop("square")


def _in_cells(nodes: DataFrame, seed: int, number: int) -> DataFrame:
    """The nearest neighbours of each node among those that share a near pivot with it.

    Pivots are drawn by a hash of the id, so that a lost task draws the same ones again.  A few of them, about the
    square root of their number, mark regions; a node meets the pivots of its nearest regions only.
    """
    kind = _kind(nodes)
    drawn = nodes.select("node", "vector", F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(1 << 30)).alias("draw"))
    marks = drawn.orderBy("draw", "node").limit(ceil(sqrt(number / PER_PIVOT))).collect()
    if not marks:
        return nodes.sparkSession.createDataFrame([], GRAPH)
    centres = np.array([m["vector"] for m in marks], np.float32)
    pivot = F.col("draw") <= max(marks[-1]["draw"], (1 << 30) // PER_PIVOT)

    def in_regions(batches):
        for batch in batches:
            regions = _nearest_places(products := _matrix(batch.column(1)) @ centres.T, NEAR)
            home = regions == products.argmax(axis=1)[:, None]
            rows = np.repeat(np.arange(len(regions)), regions.shape[1])
            own = batch.take(pa.array(rows))
            leads = own.column(2).to_numpy(zero_copy_only=False) & home.ravel()
            yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(leads), pa.array(regions.ravel(), pa.int64())],
                                             names=["node", "vector", "leads", "region"])

    def at_pivots(rows: pa.Table) -> pa.Table:
        pivots = rows.filter(rows["leads"])
        ids, centres = pivots["node"].to_numpy(), _matrix(pivots["vector"].combine_chunks()).T
        out = []
        for start in range(0, rows.num_rows, CELL):
            part = rows.slice(start, CELL).select(["node", "vector"])
            near = _nearest_places(_matrix(part["vector"].combine_chunks()) @ centres, NEAR)
            own = part.take(pa.array(np.repeat(np.arange(len(near)), near.shape[1])))
            out.append(own.append_column("pivot", pa.array(ids[near.ravel()], pa.int64())))
        return pa.concat_tables(out)

    def compared(rows: pa.Table) -> pa.Table:
        out = []
        for start in range(0, rows.num_rows, CELL):
            part = rows.slice(start, CELL)
            x = _matrix(part["vector"].combine_chunks())
            out += [_lists(ids, list(others), list(near)) for ids, others, near in _within(part["node"].to_numpy(), x, PER_CELL)]
        return pa.Table.from_batches(out)

    members = drawn.select("node", "vector", pivot.alias("leads")).mapInArrow(
        in_regions, f"node long, vector {kind}, leads boolean, region long")
    return members.groupBy("region").applyInArrow(at_pivots, f"node long, vector {kind}, pivot long") \
        .groupBy("pivot").applyInArrow(compared, GRAPH)


def _merged(lists: DataFrame, old: DataFrame | None = None) -> DataFrame:
    """One list per node from several, and how many of its entries are not in ``old``."""
    joined = lists.groupBy("node").agg(F.flatten(F.collect_list("ids")).alias("ids"), F.flatten(F.collect_list("near")).alias("near"))
    before = F.array().cast("array<long>").alias("before") if old is None else F.col("before")
    if old is not None:
        joined = joined.join(old.select("node", F.col("ids").alias("before")), "node")

    def best(batches):
        for batch in batches:
            out = [_best(i.values.to_numpy(), n.values.to_numpy(), DEGREE) for i, n in zip(batch.column(1), batch.column(2))]
            new = [len(np.setdiff1d(o[0], b)) for o, b in zip(out, batch.column(3).to_pylist())]
            lists = _lists(batch.column(0), [o[0] for o in out], [o[1] for o in out])
            yield pa.RecordBatch.from_arrays([*lists.columns, pa.array(new, pa.int64())], names=["node", "ids", "near", "new"])

    return saved(joined.select("node", "ids", "near", before).mapInArrow(best, GRAPH + ", new long"))


def _introduced(nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Lists that the neighbours of each node gain by meeting each other."""
    edges = graph.select(F.col("node").alias("a"), F.explode(F.arrays_zip("ids", "near")).alias("e")).select("a", "e.ids", "e.near")
    chosen = F.row_number().over(Window.partitionBy("ids").orderBy(F.desc("near"), "a"))
    edges = edges.withColumn("place", chosen).where(F.col("place") <= DEGREE).select("a", F.col("ids").alias("b"))
    meetings = edges.union(edges.select("b", "a")).distinct().join(nodes.select(F.col("node").alias("b"), "vector"), "b") \
        .groupBy("a").agg(F.collect_list("b").alias("guests"), F.flatten(F.collect_list("vector")).alias("vectors"))

    def meet(batches):
        for batch in batches:
            ids, lists, near = [], [], []
            for guests, vectors in zip(batch.column(0), batch.column(1)):
                guests = guests.values.to_numpy()
                x = vectors.values.to_numpy().astype(np.float32).reshape(len(guests), -1)
                for own, others, products in _within(guests, x, DEGREE // 3):
                    ids += list(own)
                    lists += list(others)
                    near += list(products)
            yield _lists(ids, lists, near)

    return meetings.select("guests", "vectors").mapInArrow(meet, GRAPH)


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """node, ids and near: the nearest neighbours of each of ``nodes`` (node, vector) and their products."""
    number = nodes.count()
    first = _in_cells(nodes, 0, number)
    for seed in range(1, DRAWS):
        first = first.union(_in_cells(nodes, seed, number))
    graph = _merged(first)
    while True:
        graph = _merged(graph.drop("new").union(_introduced(nodes, graph)), graph)
        if number == 0 or graph.agg(F.sum("new")).first()[0] <= SETTLED * DEGREE * number:
            return graph.drop("new")


WALK = "query long, vector array<double>, ids array<long>, near array<double>, open array<long>"


def _walked(batches):
    for batch in batches:
        rows = []
        for query, vector, ids, near, guests, vectors in zip(*(c.to_pylist() if i not in (1, 5) else c for i, c in enumerate(batch.columns))):
            own = vector.values.to_numpy()
            if guests:
                found = vectors.values.to_numpy().astype(np.float64).reshape(len(guests), -1) @ own
                best, product = _best(np.array(ids + guests), np.concatenate([near, found]), BEAM)
                fresh = np.setdiff1d(best, ids)
            else:
                best, product, fresh = np.array(ids), np.array(near), np.array([], np.int64)
            rows.append((query, own, best, product, fresh))
        if rows:
            kinds = pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["query", "vector", "ids", "near", "open"])


def walk(queries: DataFrame, nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """query, ids and near: the nearest nodes that each of ``queries`` (query, vector, start: a node) finds."""
    state = queries.select("query", F.concat("vector", F.array(F.lit(0.0))).alias("vector"), F.array().cast("array<long>").alias("ids"),
                           F.array().cast("array<double>").alias("near"), F.array("start").alias("open"))
    reached = queries.select("query", F.col("start").alias("node"))
    while True:
        guests = reached.join(nodes.select("node", "vector"), "node").groupBy("query").agg(
            F.collect_list("node").alias("guests"), F.flatten(F.collect_list("vector")).alias("vectors"))
        state = saved(state.drop("open").join(guests, "query", "left").mapInArrow(_walked, WALK))
        opened = state.where(F.size("open") > 0)
        if opened.isEmpty():
            return state.select("query", "ids", "near")
        reached = (opened.select("query", F.col("ids").alias("known"), F.explode("open").alias("node")).join(graph.select("node", F.col("ids").alias("next")), "node")
                   .select("query", "known", F.explode("next").alias("node")).where(~F.array_contains("known", F.col("node")))
                   .select("query", "node").distinct())


def nearest(vectors: DataFrame, queried, number: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``number`` nearest other vectors of each row that ``queried`` selects.

    ``vectors`` has id and vector; ``queried`` is a condition on id.
    """
    nodes = saved(_with_equal_norms(graph_nodes(vectors, number + 1)))
    graph = neighbour_graph(nodes)
    own = vectors.where(queried).select(F.col("id").cast("long").alias("query"), F.col("vector").cast(_kind(vectors)).alias("vector"))
    key = F.xxhash64("vector")
    starts = nodes.select(F.col("node").alias("start"), F.xxhash64(F.slice("vector", F.lit(1), F.size("vector") - 1)).alias("key"))
    queries = saved(own.withColumn("key", key).withColumn("vector", F.col("vector").cast("array<double>")).join(starts, "key").drop("key").dropDuplicates(["query"]))
    found = walk(queries, nodes, graph).select("query", F.explode(F.arrays_zip("ids", "near")).alias("n")).select(
        "query", F.col("n.ids").alias("node"), F.col("n.near").alias("score"))
    single = found.join(nodes.select("node", "members"), "node").select("query", F.explode("members").alias("vec_id"), "score") \
        .where("vec_id <> query")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return single.withColumn("rank", rank).where(F.col("rank") <= number).select(
        F.col("query").alias("query_id"), "rank", "vec_id", "score")
