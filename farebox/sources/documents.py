"""JSON documents that each hold many records, in files of bounded size.

A writer task streams its records into one document line by line, so no text of a whole document
is ever built.  Reading takes one file per task: a long file list is read in parallel, and a
damaged document gives no rows while all others load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Records of one document, about.
RECORDS = 50_000


def write_documents(records: DataFrame, path: str, opening: str = "[", closing: str = "]", size: int = RECORDS) -> str:
    """Write a column of JSON texts as documents: ``opening``, the records with commas between them, ``closing``."""
    import pandas as pd

    def lines(batches):
        first = True
        for batch in batches:
            texts = batch.iloc[:, 0]
            if len(texts):
                yield pd.DataFrame({"value": [(opening if first else ",") + texts.iloc[0], *("," + texts.iloc[1:])]})
                first = False
        if not first:
            yield pd.DataFrame({"value": [closing]})

    records = records.toDF("record")
    parts = max(1, -(-records.count() // size))
    records.repartition(parts).mapInPandas(lines, "value string").write.mode("overwrite").text(path)
    return path


def write_array_documents(df: DataFrame, path: str, size: int = RECORDS) -> str:
    """Write all rows as JSON arrays of record objects, about ``size`` in each."""
    return write_documents(df.select(F.to_json(F.struct("*"))), path, size=size)


def read_array_documents(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """The records of documents that each hold one array, on one line or many; missing fields are null."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="DROPMALFORMED")
