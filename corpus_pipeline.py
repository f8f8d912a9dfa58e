"""Turn a document table into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), works on all rows that the stage before it
kept, and returns a DataFrame with the columns of docs; the last returns the packed
pieces.  Columns that a stage does not use pass through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import jobs, near_duplicates, packing, secrets, source_mix, toxicity
from farebox.llm.common import read_table, saved
from farebox.session import fresh_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = jobs.toxicity_model(spark, docs, data_dir)
    # Numbered names keep the columns of docs apart from those that the scores need.
    rows = docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])
    rows = rows.withColumn("text", F.col(f"column_{docs.columns.index('text')}"))
    return toxicity.scored(rows, model).where("score < 0.5").drop("score").toDF(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each doc_id."""
    found = saved(near_duplicates.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")))
    once = docs.join(found.where("not kept or rows > 1").select("doc_id"), "doc_id", "left_anti")
    repeated = found.where("kept and rows > 1").select("doc_id")
    if not repeated.isEmpty():
        once = once.select(docs.columns).union(
            docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))
    return once.select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts; n_chars follows where a text changes."""
    found = secrets.find_secrets(docs.select(F.struct("*").alias("row"), "text"))
    spans = F.col("secret_spans")
    found = found.select("row", "secret_spans", secrets.masked(F.col("text"), spans).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.size(spans) > 0, F.length("text")).otherwise(
        F.col("row.n_chars") if "n_chars" in docs.columns else F.lit(None))}
    return found.select([changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c)
                         for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for; repeated documents are repeated rows."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    return source_mix.mixed(rows).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, writing each stage's result before the next reads it."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
