"""Mix documents of several sources to target weights.

Each source has a target in words: its weight's share of all words, at most
``epochs`` times what the source holds; what a full source cannot take goes to the
others by weight.  A source is first taken whole as often as its target allows.  The
rest is a weighted sample without replacement after Efraimidis and Spirakis: every
document draws u^(1/quality), documents are taken in falling order of this key, and
the running total of their words stops at the remaining budget.

Defined results: a null text has no words; null is a source of its own, last in order;
rows equal in doc_id and text share one key and are taken together.  The keys come from
hashes of the rows, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import WORD, saved

WEIGHTS = (5, 2, 1)
EPOCHS = 3
#: Slices of the key range of each source; only the slice where the budget ends is sorted.
SLICES = 1024
PARTS = 64


def quality(text: Column) -> Column:
    """A document's quality weight: 1 for words of natural length, less the further the mean is off six."""
    mean = F.length(text) / (F.regexp_count(text, F.lit(WORD)) + 1)
    return F.coalesce(1 / (1 + F.abs(F.log((mean + 1) / 7))), F.lit(0.5))


def with_order(documents: DataFrame, weight: Column | None = None, seed: int = 17) -> DataFrame:
    """``documents`` with size (words) and draw, from 0 to 1: 1 less the sampling key, so the first is the least."""
    weight = quality(F.col("text")) if weight is None else weight
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 1) / float(1 << 53)
    return documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")) \
        .withColumn("draw", 1 - F.pow(uniform, 1 / weight))


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size) with the target of each source.

    Sources fill up in the order of capacity per unit of weight.  The level, words per unit
    of weight, is what the first source that does not fill up and all after it share.
    """
    order = F.col("source").isNull(), F.col("source")
    place = F.row_number().over(Window.orderBy(*order)) - 1
    capacity = F.col("source_size") * float(epochs)
    filling = Window.orderBy(F.col("capacity") / F.col("weight"), *order)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_sources = Window.partitionBy()
    level = (F.sum("source_size").over(all_sources) - F.coalesce(
        F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum("weight").over(rest)
    return (sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))
            .withColumn("capacity", capacity).withColumn("level", level)
            .withColumn("open", F.col("level") * F.col("weight") <= F.col("capacity"))
            .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(all_sources))
            .withColumn("target", F.least("capacity", F.coalesce(F.col("level") * F.col("weight"), "capacity")))
            .select("source", "source_size", "target"))


def shares(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = EPOCHS) -> DataFrame:
    """Per source of ``sized`` (source, size, draw): source_size, target, whole epochs, and the last draw taken."""
    sized = sized.select("source", "size", "draw", F.floor(F.col("draw") * SLICES).alias("slice"))
    sums = saved(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")))
    plan = targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = saved(plan.withColumn("whole", whole.cast("int")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")))

    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    last = (sums.withColumn("upto", upto).join(plan.select(F.col("source").alias("_source"), "rest"),
                                               F.col("source").eqNullSafe(F.col("_source")))
            .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")) & (F.col("rest") > 0))
            .select("_source", F.col("slice").alias("_slice"), (F.col("rest") - F.col("upto") + F.col("words")).alias("left")))
    # Within the last slice, a document is taken if at least half of it fits.
    total = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    cut = (sized.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
           .withColumn("fits", total - F.col("size") / 2 <= F.col("left"))
           .groupBy("_source", "_slice").agg(F.max(F.when(F.col("fits"), F.col("draw"))).alias("draw"))
           .select("_source", F.coalesce("draw", F.col("_slice") / SLICES - 1e-12).alias("last_draw")))
    return plan.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("last_draw", F.lit(-1.0)).alias("last_draw"))


def with_copies(ordered: DataFrame, plan: DataFrame) -> DataFrame:
    """``ordered`` with the columns of its source's plan and copies, how often the mix takes the row."""
    # One source may hold a third of all rows, so each source's rows meet its plan in several parts.
    plan = plan.withColumnRenamed("source", "_source").withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.floor(F.col("draw") * SLICES).cast("int") % PARTS
    return ordered.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (part == F.col("_part"))).withColumn(
        "copies", F.col("whole") + (F.col("draw") <= F.col("last_draw")).cast("int")).drop("_source", "_part")


def mix_report(documents: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (words the mix takes, repeats counted) of every document."""
    ordered = saved(with_order(documents).select("doc_id", "source", "size", "draw"))
    return with_copies(ordered, shares(ordered)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(documents: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as it is taken."""
    ordered = with_order(documents)
    plan = shares(saved(ordered.select("source", "size", "draw")))
    repeats = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return with_copies(ordered, plan).withColumn("_", repeats).select(*documents.columns)
