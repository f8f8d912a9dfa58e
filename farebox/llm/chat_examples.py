"""Training examples from conversations, one for each assistant turn.

An example holds all turns before its target as context; only the target's text is
trainable.  Turns after the last assistant turn, or those of a conversation without
one, end in an example without a trainable part, so that no turn is lost.

A turn reads <|im_start|>role<|im_sep|>text<|im_end|>.  Wherever a role or text holds the
beginning of such a marker, a backslash is put into it: <| becomes <\\| and <\\| becomes
<\\\\|, which ``unescaped`` takes back.

Defined results: null texts and roles are empty; turns are ordered by turn, then role and
text, nulls first; repeated rows are turns of their own; rows without conv_id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """conv_id, example (from 1), last, text, and the code points loss_start to loss_end that are trainable."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit(BETWEEN))
    parts = F.transform("turns", lambda t: F.struct(head(t).alias("head"), escaped(t["text"]).alias("text"),
                                                    (t["role"] == "assistant").alias("target")))
    numbers = F.sequence(F.lit(1), F.size("parts"))
    ends = F.filter(numbers, lambda i: F.element_at("parts", i)["target"] | (i == F.size("parts")))
    exploded = grouped.select("conv_id", parts.alias("parts")).select(
        "conv_id", "parts", F.posexplode(ends).alias("example", "upto"))
    joined = lambda array: F.array_join(F.transform(array, lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    target = F.element_at("parts", F.col("upto"))
    return (exploded.select("conv_id", (F.col("example") + 1).alias("example"), (F.col("upto") == F.size("parts")).alias("last"),
                            joined(F.slice("parts", F.lit(1), F.col("upto") - 1)).alias("context"), target.alias("target"))
            .select("conv_id", "example", "last", F.concat("context", "target.head", "target.text", F.lit(END)).alias("text"),
                    (F.length("context") + F.length("target.head")).alias("loss_start"),
                    F.when(F.col("target.target"), F.length("target.text")).otherwise(0).alias("loss_length"))
            .withColumn("loss_end", F.col("loss_start") + F.col("loss_length")).drop("loss_length"))


def turns_of(text: Column) -> Column:
    """The (role, text) turns that an example was written from."""
    parts = F.filter(F.split(text, r"<\|im_end\|>"), lambda p: p.startswith(START))
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring(F.substring_index(p, BETWEEN, 1), len(START) + 1, 1 << 30)).alias("role"),
        unescaped(F.substring_index(p, BETWEEN, -1)).alias("text")))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, its turns, the trainable text of all examples in order, and their total length."""
    loss = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    return (examples.select("conv_id", "example", F.when(F.col("last"), F.col("text")).alias("whole"), loss.alias("loss"),
                            F.length("text").alias("chars"))
            .groupBy("conv_id").agg(F.max("whole").alias("whole"), F.sum("chars").alias("formatted_chars"),
                                    F.array_sort(F.collect_list(F.struct("example", "loss"))).alias("losses"))
            .select("conv_id", turns_of(F.col("whole")).alias("turns"), "formatted_chars",
                    F.array_join(F.col("losses.loss"), "").alias("loss")))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Checksums of what the examples of each conversation hold, read back from the examples."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read_back(chat_examples(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(turns).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
