"""Document fingerprints: the smallest hashes of a text's word shingles.

The ``SIZE`` smallest hashes of a set are a fair sample of it, and those of a union are
the smallest of both sketches.  Fingerprints of parts therefore merge, and two
fingerprints tell how much their texts have in common, how much of one the other
contains, and how many distinct shingles a text has.

Defined results: null and empty texts have the empty fingerprint, which is like itself (1)
and unlike any other (0); equal texts have equal fingerprints; texts are read whole.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from farebox.llm.common import text_slices
from farebox.llm.shingles import common, shingle_sets

SIZE = 128


def encode(members: np.ndarray) -> str:
    """The fingerprint of a sorted set of hashes."""
    return base64.b64encode(members[:SIZE].astype(">u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two sketched sets together."""
    return np.union1d(a, b)[:SIZE]


def resemblance_of(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the union that both sets hold."""
    both = union(a, b)
    if not len(both):
        return 1.0
    return common(both, np.intersect1d(a, b, assume_unique=True)) / len(both)


def distinct_of(a: np.ndarray) -> float:
    """Number of distinct shingles: exact below SIZE, else from how densely the smallest hashes lie."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) / ((float(a[-1]) + 1) / 2.0 ** 64)


def containment_of(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the first set that the second holds too."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance_of(a, b) * distinct_of(union(a, b)) / distinct_of(a))


@F.pandas_udf(DoubleType())
def resemblance(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([1.0 if x == y else resemblance_of(decode(x), decode(y)) for x, y in zip(a, b)], dtype=float)


@F.pandas_udf(DoubleType())
def containment(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([containment_of(decode(x), decode(y)) for x, y in zip(a, b)], dtype=float)


@F.pandas_udf(DoubleType())
def distinct_shingles(a: pd.Series) -> pd.Series:
    return pd.Series([distinct_of(decode(x)) for x in a], dtype=float)


@F.pandas_udf(StringType())
def merged(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([encode(union(decode(x), decode(y))) for x, y in zip(a, b)], dtype=str)


def with_fingerprints(documents: DataFrame, *texts: str) -> DataFrame:
    """``documents`` with the fingerprint of each column named in ``texts`` in its place."""
    schema = documents.withColumns({t: F.lit("") for t in texts}).schema
    places = [documents.columns.index(t) for t in texts]

    def replace(batches):
        for batch in batches:
            for start, stop in text_slices(batch.column(places[0])):
                part = batch.slice(start, stop - start)
                columns = part.columns
                for at in places:
                    columns[at] = pa.array([encode(s) for s in shingle_sets(columns[at].to_pylist())], pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(replace, schema)
