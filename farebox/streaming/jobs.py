"""Structured Streaming jobs over the counter feed and rider feedback.

Both read a folder of Parquet files with a declared schema, in arrival
(file) order, a few files per micro-batch, and keep progress in a
checkpoint folder on shared storage; restarting with the same checkpoint
resumes where the last committed micro-batch ended.

* ``daily_route_ridership_stream`` keeps per (service_date, route_id) record
  counts, ridership and late records.  Late and re-delivered records are
  expected, so there is no watermark: each micro-batch is merged into a
  ``DailyTable``, in which copies count once.  A micro-batch that was merged
  but not yet noted in the checkpoint before a crash replaces itself.
* ``feedback_sentiment_stream`` cleans and scores each comment on its own
  (no state) and appends to a Parquet sink, whose commit log gives
  exactly-once output across restarts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import feedback as FB
from farebox.operators.quality import is_late
from farebox.sources.daily_table import DailyTable
from farebox.sources.schemas import FEEDBACK, TRIP_RECORDS

SCORED_COLUMNS = ["feedback_id", "processed_text", "sentiment_positive", "sentiment_negative",
                  "sentiment_neutral", "sentiment_compound", "sentiment"]


def route_table(spark: SparkSession, table_root: str) -> DailyTable:
    """The daily ridership table per route."""
    return DailyTable(spark, table_root, "record_id long, service_date timestamp_ntz, route_id string, ridership long, late int",
                      ("service_date", "route_id"), {"records": F.count("*"), "ridership_sum": F.coalesce(F.sum("ridership"), F.lit(0)),
                                                     "late_records": F.coalesce(F.sum("late"), F.lit(0))})


def daily_route_ridership_stream(spark: SparkSession, source_dir: str, table_root: str,
                                 checkpoint_dir: str, files_per_batch: int = 1,
                                 timeout_s: float | None = None) -> DataFrame:
    """Run the stream over everything available now, then return the current table."""
    table = route_table(spark, table_root)
    run_tag = hashlib.sha1(checkpoint_dir.encode()).hexdigest()[:12]

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.where("route_id is not null").select(
            "record_id", "service_date", "route_id", "ridership", is_late().cast("int").alias("late")), f"{run_tag}-{batch_id}")

    query = (spark.readStream.schema(TRIP_RECORDS).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source_dir)
             .writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    return table.rows()


def feedback_sentiment_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                              checkpoint_dir: str, files_per_batch: int = 1,
                              timeout_s: float | None = None) -> DataFrame:
    """Clean and score comments as they arrive; return the sink's rows so far."""
    stream = (spark.readStream.schema(FEEDBACK).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    scored = FB.score_sentiment(FB.clean_and_filter(stream)).select(*SCORED_COLUMNS)
    query = (scored.writeStream.format("parquet").option("path", sink_dir)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    return spark.read.parquet(sink_dir)
