"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "postlens", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library assumes.

    Adaptive execution re-plans joins and shuffle partition counts at run
    time, and skew-join splitting handles hot tags or authors. Session time
    zone is UTC so that timestamp output does not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Post bodies reach tens of kilobytes; smaller vectorized batches
        # keep a scan task's memory bounded when the body column is read.
        "spark.sql.parquet.columnarReaderBatchSize": "1024",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, or from the context's checkpoint
    directory when that was set programmatically. A job that needs stored
    state fails early when neither is configured rather than falling back to
    a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for stored state"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return f"{shared_dir(spark)}/postlens/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside this block leave no shuffle files behind. Spark else
    keeps them until its driver happens to collect garbage, so the steps of a
    long job would add up on disk. For results that are written in full."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back, so that
    what follows neither computes it again nor depends on its executors."""
    path = new_work_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")
