"""Vectors compressed to one short code per part, with codebooks learned in whole numbers.

Components are scaled to integers and vectors cut into PARTS equal parts.  Each part position
has a codebook of up to ENTRIES parts; a vector's code names the nearest entry of each.
Codebooks start from the vectors with the smallest ids and are refined in ROUNDS passes:
tasks add up the parts that each entry is nearest to, and only those sums reach the driver.

The nearest entry is found by equal-average search.  Entries are sorted by the sum of their
components; a part looks outward from its own sum and stops once the squared gap of the sums
over the number of components is above its best distance, as no entry further out can be
nearer.  Integers make every result exact and alike at any number of tasks.

Defined results: vectors that are null or hold a null, infinite or undefined component take no
part, nor do those whose length is not that of the kept vector with the smallest id; scaled components beyond
+-2^30 / (part length + 2) count as that limit, so that distances fit 64 bits; with fewer
vectors than ENTRIES, codebooks are smaller.  Other columns of the input are kept.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``book`` for each row of ``parts``, the first of equals, and its squared distance."""
    length = parts.shape[1]
    order = np.argsort(book.sum(axis=1), kind="stable")
    sums, own = book.sum(axis=1)[order], parts.sum(axis=1)
    far = np.iinfo(np.int64).max
    best, index = np.full(len(parts), far), np.full(len(parts), len(book))
    above = np.searchsorted(sums, own)
    below = above - 1
    sums = np.append(sums, 0)  # what a side without further entries reads
    open_rows = np.arange(len(parts))
    while len(open_rows):
        up, down = above[open_rows], below[open_rows]
        rise = np.where(up < len(book), sums[up] - own[open_rows], far)
        fall = np.where(down >= 0, own[open_rows] - sums[down], far)
        gap = np.minimum(rise, fall)
        inside = gap < far
        inside[inside] = gap[inside] ** 2 <= np.minimum(best[open_rows[inside]], far // length) * length
        open_rows, upward = open_rows[inside], (rise <= fall)[inside]
        entry = order[np.where(upward, up[inside], down[inside])]
        distance = ((parts[open_rows] - book[entry]) ** 2).sum(axis=1)
        nearer = (distance < best[open_rows]) | ((distance == best[open_rows]) & (entry < index[open_rows]))
        best[open_rows[nearer]], index[open_rows[nearer]] = distance[nearer], entry[nearer]
        above[open_rows] += upward
        below[open_rows] -= ~upward
    return index, best


def scaled_parts(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors take part, and their integers as (vector, part, component)."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # nulls become undefined numbers
    sizes = np.array(vectors.value_lengths().fill_null(-1))
    right = np.flatnonzero(sizes == length)
    begin = np.cumsum(np.maximum(sizes, 0)) - np.maximum(sizes, 0)
    rows = values[begin[right][:, None] + np.arange(length)]
    finite = np.isfinite(rows).all(axis=1)
    limit = 2 ** 30 // (length // PARTS + 2)
    whole = np.clip(np.floor(SCALE * rows[finite]), -limit, limit).astype(np.int64)
    return right[finite], whole.reshape(len(whole), PARTS, length // PARTS)


def first_codebooks(vectors: DataFrame) -> np.ndarray:
    """The parts of the kept vectors with the smallest ids, as (part, entry, component)."""
    numbers = F.col("vector").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vector").isNotNull() & finite).select("id", numbers.alias("vector"))
    # Vectors of another length than the first one's take no part.
    length = kept.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    if length is None:
        return np.zeros((PARTS, 0, 0), np.int64)
    if length[0] % PARTS:
        raise ValueError(f"vectors of {length[0]} components can't be cut into {PARTS} equal parts")
    rows = kept.where(F.size("vector") == length[0]).orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    return scaled_parts(pa.array([r["vector"] for r in rows], pa.list_(pa.float64())), length[0])[1].transpose(1, 0, 2)


def _sums(books: np.ndarray):
    """For each part, entry and component: the sum over the parts nearest to the entry, and their number."""

    def add(batches):
        total, number = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            parts = scaled_parts(batch.column(0), PARTS * books.shape[2])[1]
            for k, book in enumerate(books):
                index, _ = nearest_entries(parts[:, k], book)
                np.add.at(total[k], index, parts[:, k])
                number[k] += np.bincount(index, minlength=len(book))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(books.size)), pa.array(total.ravel()), pa.array(np.repeat(number.ravel(), books.shape[2]))],
            names=["place", "total", "number"])

    return add


def trained_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of ``vectors`` (id, vector)."""
    books = first_codebooks(vectors)
    for _ in range(rounds if books.size else 0):
        sums = vectors.select("vector").mapInArrow(_sums(books), "place long, total long, number long")
        rows = sums.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("number")).collect()
        flat = books.ravel().copy()
        for place, total, number in rows:
            if number:
                flat[place] = int(total) // number
        books = flat.reshape(books.shape)
    return books


def encoded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` that take part, with ``code`` (two hex digits a part) and ``error`` (squared distance) for ``vector``."""
    at = vectors.columns.index("vector")
    schema = StructType([*vectors.drop("vector").schema, StructField("code", StringType()), StructField("error", LongType())])

    def encode(batches):
        for batch in batches:
            rows, parts = scaled_parts(batch.column(at), PARTS * books.shape[2])
            found = [nearest_entries(parts[:, k], book) for k, book in enumerate(books)]
            code = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            others = [c.take(pa.array(rows)) for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array([code[i:i + 2 * PARTS] for i in range(0, len(code), 2 * PARTS)], pa.string()),
                 pa.array(sum(distance for _, distance in found))], names=schema.names)

    return vectors.mapInArrow(encode, schema) if books.size else vectors.limit(0).select(
        *vectors.drop("vector").columns, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimals, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
