"""Reading and writing tables by file type.

``load_table`` dispatches on the path's suffix (or an explicit ``fmt``) to the
CSV, Parquet or JSON reader; ``save_table`` overwrites a folder of part files
in the matching format.  Missing paths and unknown formats are errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import table_path
from farebox.sources.schemas import SCHEMAS

FORMATS = ("csv", "parquet", "json")


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        fmt = fmt.lower()
    else:
        stem = path.rstrip("/").rsplit("/", 1)[-1]
        fmt = stem.rsplit(".", 1)[-1].lower() if "." in stem else ""
        if fmt == "jsonl":
            fmt = "json"
    if fmt not in FORMATS:
        raise ValueError(f"unsupported file type {fmt!r} for {path}; "
                         f"expected one of {FORMATS}")
    return fmt


def load_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str | None = None, **options) -> DataFrame:
    """Read a CSV (with header), Parquet or JSON-lines table.

    A declared ``schema`` is used when given; otherwise CSV infers types.
    A path that does not exist raises an AnalysisException from Spark.
    """
    fmt = _format_of(path, fmt)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        opts = {"header": "true", "escape": '"', "multiLine": "true"}
        if schema is None:
            opts["inferSchema"] = "true"
        opts.update(options)
        return reader.options(**opts).csv(path)
    if fmt == "json":
        return reader.options(**options).json(path)
    return reader.options(**options).parquet(path)


def save_table(df: DataFrame, path: str, fmt: str | None = None,
               partition_by: list[str] | None = None, **options) -> str:
    """Overwrite ``path`` with ``df`` as CSV (with header), Parquet or JSON lines."""
    fmt = _format_of(path, fmt)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        opts = {"header": "true", "escape": '"', "quoteAll": "false"}
        opts.update(options)
        writer.options(**opts).csv(path)
    elif fmt == "json":
        writer.options(**options).json(path)
    else:
        writer.options(**options).parquet(path)
    return path


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def require_columns(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> None:
    """Raise ValueError unless the files of table ``name`` hold all ``columns``; a declared schema would hide missing ones."""
    missing = set(columns) - set(spark.read.parquet(table_path(data_dir, name)).columns)
    if missing:
        raise ValueError(f"table {name} lacks the columns {sorted(missing)}")


def save_processed(df: DataFrame, processed_dir: str, file_name: str) -> str:
    """Write ``df`` under ``processed_dir`` by the name's suffix; an unknown suffix writes Parquet."""
    stem, _, suffix = file_name.rpartition(".")
    if suffix.lower() not in FORMATS + ("jsonl",):
        file_name = f"{file_name if not stem else stem}.parquet"
    return save_table(df, f"{processed_dir.rstrip('/')}/{file_name}")


def run_pipeline(spark: SparkSession, input_path: str, output_path: str, transform,
                 schema: T.StructType | None = None) -> DataFrame:
    """Load a table, apply ``transform`` (DataFrame -> DataFrame), write it, and return the written rows."""
    out = transform(load_table(spark, input_path, schema))
    save_table(out, output_path)
    return load_table(spark, output_path, out.schema)


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A key of the table's present files: it changes when one is added, removed or rewritten."""
    file = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = spark.read.parquet(table_path(data_dir, name)).select(*file).distinct()
    return str(files.agg(F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()[0])
