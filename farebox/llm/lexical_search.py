"""The documents that share the rarest and most frequent terms with each query text, ranked exactly.

A document is a sparse vector over the terms of the queries: how often a term occurs, damped
by the document's length, times the term's weight.  A score is the inner product of that vector
with the 0/1 vector of a query's terms, in whole numbers.

Each task builds ball trees over its documents.  No document of a ball scores more than its
centre plus the query's length times the ball's radius, so subtrees are visited best first and
left out once that bound, rounded upward, is below the query's tenth best score so far.
Documents at the leaves are scored in integers.  A task returns its best for each query only.

Queries are a stated set that is held in blocks of bounded size; each block goes over all documents.

Defined results: rows of queries that share an id are one query with all their terms; terms of
null and empty texts are none; equal scores rank by ascending doc_id, a missing one last; rows of
documents that share a doc_id are ranked each by itself.  Other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import saved

#: A term: letters, digits and all signs beyond ASCII.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))
TOP = 10
#: Terms of queries held at a time, documents of a tree and of a leaf, and bytes of text cut into terms at a time.
QUERY_TERMS = 1 << 17
TREE, LEAF = 4096, 32
PIECE = 1 << 20
LAST = np.iinfo(np.int64).max


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    counts, start = Counter(), 0
    while start < len(text):
        gap = GAP.search(text, start + PIECE)
        stop = gap.start() if gap else len(text)
        counts.update(TERM.findall(text[start:stop].translate(LOWER)))
        start = stop
    return counts


def _utf8(text) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def query_blocks(queries: DataFrame) -> Iterator[dict]:
    """Ids and terms of all queries, QUERY_TERMS terms at a time."""
    block, held = {}, 0
    ordered = queries.select("item_id", "text").orderBy("item_id")
    for item, text in ordered.toLocalIterator():
        terms = set(term_counts((text or "").encode()))
        if held + len(terms) > QUERY_TERMS and block and item not in block:
            yield block
            block, held = {}, 0
        block.setdefault(item, set()).update(terms)
        held += len(terms)
    if block:
        yield block


def _document_terms(place: dict[bytes, int]):
    """Of each document: its number of terms, and the queries' terms with their counts."""

    def count(batches):
        for batch in batches:
            numbers, places, times, sizes = [], [], [], [0]
            for text in batch.column(1):
                counts = term_counts(_utf8(text))
                numbers.append(counts.total())
                for term in counts.keys() & place.keys():
                    places.append(place[term])
                    times.append(counts[term])
                sizes.append(len(places))
            ends = pa.array(sizes, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(numbers, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(places, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], names=["doc_id", "n_terms", "terms", "counts"])

    return count


class Rows:
    """Sparse vectors: the places and values of each row lie between two of ``ends``."""

    def __init__(self, ends: np.ndarray, place: np.ndarray, value: np.ndarray):
        self.ends, self.place, self.value = ends, place, value

    def __len__(self) -> int:
        return len(self.ends) - 1

    def take(self, rows: np.ndarray) -> Rows:
        size = np.diff(self.ends)[rows]
        ends = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.ends[rows] - ends[:-1], size) + np.arange(ends[-1])
        return Rows(ends, self.place[at], self.value[at])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per entry over each row; every row has an entry."""
        return np.add.reduceat(values, self.ends[:-1])

    def dense(self, row: int, width: int) -> np.ndarray:
        out = np.zeros(width)
        at = slice(self.ends[row], self.ends[row + 1])
        out[self.place[at]] = self.value[at]
        return out


class BallTree:
    """Nodes with a centre and a radius over sparse vectors; leaves hold up to LEAF of them."""

    def __init__(self, rows: Rows, width: int):
        self.width = width
        self.centres, self.radii, self.children, self.leaves = [], [], [], []
        self._add(rows, np.arange(len(rows)))

    def _add(self, rows: Rows, names: np.ndarray) -> int:
        node = len(self.radii)
        centre = np.bincount(rows.place, rows.value, self.width) / len(rows)
        squares = rows.sums(rows.value.astype(np.float64) ** 2)
        own = float(centre @ centre)
        away = squares - 2 * rows.sums(rows.value * centre[rows.place]) + own
        # Rounding may make a distance too small, by far less than this share of the numbers it is made of.
        self.radii.append(math.sqrt(max(0.0, float((away + 1e-9 * (squares + own)).max()))))
        self.centres.append(centre)
        self.children.append(())
        self.leaves.append(None)
        if len(rows) <= LEAF:
            self.leaves[node] = rows, names
            return node
        one = rows.dense(int(away.argmax()), self.width)
        other = rows.dense(int((squares - 2 * rows.sums(rows.value * one[rows.place])).argmax()), self.width)
        order = np.argsort(rows.sums(rows.value * (one - other)[rows.place]), kind="stable")
        halves = order[:len(order) // 2], order[len(order) // 2:]
        self.children[node] = tuple(self._add(rows.take(half), names[half]) for half in halves)
        return node


class Searcher:
    """The best documents of each query among those it has been shown."""

    def __init__(self, queries: list[np.ndarray], width: int):
        self.queries, self.width = queries, width
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]
        self.ends = np.cumsum([0, *map(len, queries)])
        self.terms = np.concatenate([*queries, np.zeros(0, np.int64)]).astype(np.int64)

    def show(self, ids: np.ndarray, rows: Rows) -> None:
        """Search documents with at least one entry each, all of them integers above 0."""
        tree = BallTree(rows, self.width)
        lengths = np.sqrt(np.diff(self.ends))
        bounds = np.stack([np.add.reduceat(centre[self.terms], self.ends[:-1]) + lengths * radius
                           for centre, radius in zip(tree.centres, tree.radii)]) * (1 + 1e-9)
        wanted = np.zeros(self.width, np.int64)
        for query, (terms, best) in enumerate(zip(self.queries, self.best)):
            wanted[terms] = 1
            bound = bounds[:, query].tolist()
            ahead = [(-bound[0], 0)]
            while ahead:
                most, node = heapq.heappop(ahead)
                if len(best) == TOP and -most < best[0][0]:
                    break
                for child in tree.children[node]:
                    heapq.heappush(ahead, (-bound[child], child))
                if tree.leaves[node]:
                    leaf, names = tree.leaves[node]
                    scores = leaf.sums(leaf.value * wanted[leaf.place])
                    least = best[0][0] if len(best) == TOP else 1
                    for i in np.flatnonzero(scores >= least).tolist():
                        found = int(scores[i]), -int(ids[names[i]])
                        if len(best) < TOP:
                            heapq.heappush(best, found)
                        elif found > best[0]:
                            heapq.heapreplace(best, found)
            wanted[terms] = 0


def _searches(queries: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int):
    """The TOP best documents of a task for each query."""

    def search(batches):
        searcher = Searcher(queries, len(weights))
        for batch in batches:
            for start in range(0, batch.num_rows, TREE):
                part = batch.slice(start, TREE)
                ids = part.column(0).fill_null(LAST).to_numpy()
                terms, counts = part.column(2), part.column(3)
                size = terms.value_lengths().to_numpy()
                place, count = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                damping = 10 + 90 * part.column(1).to_numpy() * documents // all_terms
                value = weights[place] * (1_000_000_000 * count // (1000 * count + 8 * np.repeat(damping, size)))
                some = value > 0
                size = np.bincount(np.repeat(np.arange(len(size)), size)[some], minlength=len(size))
                if size.any():
                    searcher.show(ids[size > 0], Rows(np.concatenate([[0], np.cumsum(size[size > 0])]), place[some], value[some]))
        found = [(query, None if -name == LAST else -name, score) for query, best in enumerate(searcher.best) for score, name in best]
        query, doc_id, score = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc_id, pa.int64()), pa.array(score, pa.int64())],
                                         names=["query", "doc_id", "score"])

    return search


def best_documents(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """item_id, rank, doc_id and score of the TOP best ``documents`` (doc_id, text) for each of ``queries`` (item_id, text)."""
    spark = documents.sparkSession
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in query_blocks(queries):
        place = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
        vectors = saved(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
            _document_terms(place), "doc_id long, n_terms long, terms array<int>, counts array<int>"))
        number, total = vectors.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        weights = np.zeros(len(place), np.int64)
        for term, holders in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * number + 2) / (2 * holders + 1)))
        items = [(item, np.array(sorted(place[t] for t in terms))) for item, terms in block.items() if terms]
        if not items or not number:
            continue
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query int, item_id long")
        best = vectors.mapInArrow(_searches([terms for _, terms in items], weights, number, total), "query int, doc_id long, score long")
        found = found.union(best.join(F.broadcast(names), "query").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).select("item_id", "rank", "doc_id", "score")
