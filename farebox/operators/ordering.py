"""Exact global ranks and exactly sized splits without a single-partition sort.

A global ``row_number()`` window with no partition moves every row into one
task.  ``global_rank`` instead range-partitions on the (unique) order key --
Spark samples the key to balance partitions, so a hot date does not end up in
one task -- sorts within partitions, and adds to each row's position inside
its partition the number of rows in all earlier partitions.  The partitioned
rows are checkpointed to the shared folder first, so counts and positions are
taken from the same materialised layout even if executors are lost.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import checkpoint_root

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order_cols, rank_col: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row in ascending ``order_cols``.

    ``order_cols`` must identify rows uniquely (add the record key as the
    last column) so that the rank is deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = list(order_cols)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.repartitionByRange(n_parts, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            .bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    laid_out = laid_out.checkpoint(eager=True)
    counts = {r["_pid"]: r["count"] for r in laid_out.groupBy("_pid").count().collect()}
    offsets, running = [], 0
    for pid in sorted(counts):
        offsets.append((pid, running))
        running += counts[pid]
    schema = T.StructType([T.StructField("_pid", T.IntegerType()),
                           T.StructField("_offset", T.LongType())])
    offset_df = spark.createDataFrame(offsets, schema)
    return (laid_out.join(F.broadcast(offset_df), "_pid")
            .withColumn(rank_col, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def ordered_split(df: DataFrame, order_cols, train_share: float = 0.8,
                  split_col: str = "split", rank_col: str = "position") -> DataFrame:
    """First floor(train_share * n) rows in ``order_cols`` order are 'train', the rest 'test'."""
    ranked = global_rank(df, order_cols, rank_col)
    n = ranked.count()
    cut = exact_cut(n, train_share)
    return ranked.withColumn(split_col, F.when(F.col(rank_col) < cut, "train").otherwise("test"))


def among_first(df: DataFrame, order_cols, bucket: F.Column, share: float = 0.8) -> F.Column:
    """Whether a row comes among the first floor(share * n) of ``df`` in ``order_cols`` order.

    ``bucket`` must never fall along that order, and have few values.  Its values are counted, and
    only the rows of the one that holds the cut are ranked; all others are told by comparison.
    """
    counts = sorted(map(tuple, df.groupBy(bucket).count().collect()), key=lambda c: (c[0] is not None, c[0]))
    left = exact_cut(sum(n for _, n in counts), share)
    for value, n in counts:
        if left < n:
            break
        left -= n
    else:
        return F.lit(True)
    ranked = global_rank(df.filter(bucket.eqNullSafe(F.lit(value))).select(*order_cols), order_cols, "_position")
    first = ranked.filter(F.col("_position") == left).select(*[F.col(c).cast("string") for c in order_cols]).first()
    return F.struct(*order_cols) < F.struct(*[F.lit(v).cast(df.schema[c].dataType).alias(c) for c, v in zip(order_cols, first)])


def exact_cut(n: int, share: float) -> int:
    """floor(share * n) without floating-point drift (0.8 * n is exact for share 0.8)."""
    return int(Fraction(str(share)) * n)


def seeded_order_key(key_col: str, seed: int) -> F.Column:
    """A pseudo-random order key that depends only on the seed and the row key."""
    return F.xxhash64(F.lit(seed), F.col(key_col))


def seeded_split(df: DataFrame, key_col: str = "record_id", test_size: float = 0.2,
                 seed: int = 42, split_col: str = "split") -> DataFrame:
    """Random split with exact sizes: floor((1 - test_size) * n) rows train.

    Rows are ordered by a hash of (seed, key), ties by key, so the split is
    repeatable for a seed whatever the partitioning or row order.
    """
    keyed = df.withColumn("_order", seeded_order_key(key_col, seed))
    out = ordered_split(keyed, ["_order", key_col], 1.0 - test_size, split_col, "_position")
    return out.drop("_order", "_position")
