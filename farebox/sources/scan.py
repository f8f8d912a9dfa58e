"""Multi-file scans with per-row provenance.

A folder tree is read recursively, keeping only files whose name matches a
glob; Spark's hidden ``_metadata`` column tells which file each row came
from, so per-file statistics are an ordinary aggregate.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_files(spark: SparkSession, root: str, pattern: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame | None:
    """Rows of all files under ``root`` matching ``pattern``, with ``source_file`` and ``file_name``.

    A missing folder gives ``None`` instead of an error.
    """
    try:
        df = (spark.read.format(fmt).schema(schema)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
              .load(root))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    return df.select("*", F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_name").alias("file_name"))


def file_contributions(spark: SparkSession, root: str, pattern: str, schema: T.StructType,
                       key: str, date_col: str) -> DataFrame:
    """Per matched file: rows, distinct keys, and first and last dates."""
    out_schema = T.StructType([T.StructField("file_name", T.StringType()),
                               T.StructField("rows", T.LongType()),
                               T.StructField("records", T.LongType()),
                               T.StructField(f"first_{date_col}", schema[date_col].dataType),
                               T.StructField(f"last_{date_col}", schema[date_col].dataType)])
    df = scan_files(spark, root, pattern, schema)
    if df is None:
        return spark.createDataFrame([], out_schema)
    per_key = df.groupBy("file_name", key).agg(F.count(F.lit(1)).alias("_n"),
                                               F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return per_key.groupBy("file_name").agg(
        F.sum("_n").alias("rows"), F.count(key).alias("records"),
        F.min("_lo").alias(f"first_{date_col}"), F.max("_hi").alias(f"last_{date_col}"))
