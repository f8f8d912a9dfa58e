"""Cut a table into shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each row's hash.  A shard that holds more
than its limit is split on the next bit, and only that one, until every shard fits.
Shards are named by their bits, so a table that grows splits shards but never moves
rows between the others.

Defined results: null and empty texts count no bytes; rows equal in doc_id and text
share their first 40 bits and are told apart by later ones only where a shard of them alone
is too large; a single row above the limit is a shard of its own; an empty table has no shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import saved

SHARD_BYTES = 32 << 20
CONTENT_BITS, ALL_BITS = 40, 64
#: Bits that one pass over the open rows looks ahead.
STRIDE = 8


def _prefix(bits: Column | str, depth: Column | int) -> Column:
    return F.substring(bits, F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def hash_bits(*columns: str) -> Column:
    return F.lpad(F.bin(F.xxhash64(*columns)), 64, "0")


def shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """doc_id, n_bytes, shard (its bits), depth (their number) and shard_bytes of every row of ``documents``."""
    rows = saved(documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                  F.substring(hash_bits("doc_id", "text"), 1, CONTENT_BITS).alias("bits")))
    # The saved rows keep their order, so their numbers stay the same whenever they are read.
    rows = rows.withColumn("number", F.monotonically_increasing_id())
    rows = saved(rows.select("doc_id", "n_bytes", F.concat("bits", F.substring(
        hash_bits("number"), 1, ALL_BITS - CONTENT_BITS)).alias("bits")))
    done = []
    for depth in range(0, ALL_BITS, STRIDE):
        deepest = depth + STRIDE
        cells = rows.groupBy(_prefix("bits", deepest).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        levels = cells.select("cell", "bytes", "rows", F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth"))
        nodes = levels.groupBy("depth", F.substring("cell", F.lit(1), F.col("depth")).alias("shard")).agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
        fitting = nodes.where((F.col("shard_bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == ALL_BITS))
        directory = saved(levels.select("cell", "depth", F.substring("cell", F.lit(1), F.col("depth")).alias("shard"))
                          .join(fitting.drop("rows"), ["depth", "shard"])
                          .groupBy("cell").agg(F.min_by(F.struct("shard", "depth", "shard_bytes"), "depth").alias("entry")))
        placed = rows.withColumn("cell", _prefix("bits", deepest)).join(directory, "cell", "left")
        done.append(placed.where("entry is not null").select("doc_id", "n_bytes", "entry.*"))
        rows = placed.where("entry is null").select("doc_id", "n_bytes", "bits")
        if rows.isEmpty():
            break
        rows = saved(rows)
    return reduce(DataFrame.union, done)
