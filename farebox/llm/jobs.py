"""The jobs of this package over a folder of tables; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (hash_shards, lexical_search, near_duplicates, packing, repeated_passages, secrets, source_mix, toxicity,
                         vector_codes, vector_graph, warc)
from farebox.llm.common import read_table
from farebox.session import fresh_path

#: Tokenizer of the packing job, in the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return source_mix.mix_report(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return hash_shards.shards(read_table(spark, data_dir, "documents"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by id, from which no label is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """A model fitted on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(documents, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    documents = read_table(spark, data_dir, "documents")
    scores = toxicity.scored(documents.select("doc_id", "text"), toxicity_model(spark, documents, data_dir))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[number(i).alias(f"n_{form[0]}") for i, form in enumerate(secrets.FORMS)],
                        F.sha2(secrets.listed(F.col("known_spans")).cast("binary"), 256).alias("base_sha256"),
                        secrets.listed(F.col("secret_spans")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each capture."""
    path = fresh_path(spark, "archives")
    warc.write_captures(read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("key"), "url", F.col("html").alias("payload")), path)
    return warc.capture_report(warc.read_captures(spark, path)).withColumnRenamed("key", "page_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_graph.nearest(vectors, F.col("id") % 20 == 0)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    kept = repeated_passages.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return kept.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors with its label, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    books = vector_codes.trained_codebooks(vectors)
    codes = vector_codes.encoded(vectors, books)
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
