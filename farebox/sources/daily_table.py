"""A table of daily figures over distinct records, kept up to date batch by batch.

Each batch's records are stored under their month and the batch's name; then the figures of the months
that the batch touches are computed anew from their distinct records, and only those partitions are
replaced.  Storing a batch again replaces its own records, and copies of a record
count once, so replays, late records and a restart after a crash at any point all end in the same table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.records import distinct_records

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


@dataclass(frozen=True)
class DailyTable:
    """Figures per day and further keys in the folder ``root``; ``measures`` names their aggregates over the records.

    ``columns`` are the records' columns as a schema text, ``record_id`` among them; records without ``date`` are left out.
    """

    spark: SparkSession
    root: str
    columns: str
    keys: tuple[str, ...]
    measures: dict[str, Column]
    date: str = "service_date"

    def merge(self, batch: DataFrame, name: str | None = None) -> None:
        """Merge a batch of records; a replay under the same ``name`` replaces what it stored before."""
        # Months are text: as folder names they must not depend on any time zone.
        rows = batch.where(F.col(self.date).isNotNull()).withColumns(
            {"month": F.date_format(self.date, "yyyy-MM"), "batch": F.lit(name or uuid.uuid4().hex)})
        rows.hint("rebalance", F.col("month")).write.mode("overwrite").options(**DYNAMIC).partitionBy("month", "batch").parquet(f"{self.root}/records")
        months = [r[0] for r in rows.select("month").distinct().collect()]
        if months:
            stored = self.spark.read.schema(f"{self.columns}, month string, batch string").parquet(f"{self.root}/records")
            figures = distinct_records(stored.where(F.col("month").isin(months)).drop("batch")).groupBy("month", *self.keys).agg(
                *[measure.alias(name) for name, measure in self.measures.items()])
            figures.hint("rebalance", F.col("month")).write.mode("overwrite").options(**DYNAMIC).partitionBy("month").parquet(f"{self.root}/figures")

    def rows(self) -> DataFrame:
        """The current figures."""
        empty = self.spark.createDataFrame([], self.columns).groupBy(*self.keys).agg(
            *[measure.alias(name) for name, measure in self.measures.items()])
        try:
            return self.spark.read.schema(empty.schema).parquet(f"{self.root}/figures").select(*empty.columns)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return empty
