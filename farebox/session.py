"""Spark session helpers and the shared working folder.

Jobs that persist intermediate tables, models or streaming checkpoints write
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be on shared storage (HDFS, S3, ...) so that any executor, and a
restarted job, can see it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "farebox", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (AQE on, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a job must not fall back to a
    machine-local folder that other executors cannot read.  Only a local-mode
    session without the setting gets a private scratch folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="farebox-local-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'models', 'x')``."""
    return "/".join([checkpoint_root(spark), "farebox", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def processed_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the processed form of a table of ``data_dir`` lies; the same in every run."""
    return work_path(spark, "processed", hashlib.sha1(data_dir.encode()).hexdigest()[:12], name)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file per table."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir \
        else f"{data_dir.rstrip('/')}/{name}.parquet"
