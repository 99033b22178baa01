"""Stored tables that are replaced as a whole.

A run writes its rows to a folder of its own and then adds one small record
that names it. Readers follow the latest record, so they see either the old
table or the new one, never a mixture, and a run that fails halfway leaves
the old table in place. Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _latest(spark: SparkSession, base: str) -> tuple[int, str | None]:
    """Number and folder of the current version; 0 and null without one."""
    try:
        records = spark.read.schema("number long, folder string").json(f"{base}/versions")
        row = records.agg(F.max(F.struct("number", "folder")).alias("latest")).first()["latest"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    return (row["number"], row["folder"]) if row else (0, None)


def replace_version(spark: SparkSession, base: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill a new folder, make it the current version in the
    folder ``base``, and return its path."""
    folder = f"v{uuid.uuid4().hex}"
    write(f"{base}/{folder}")
    record = spark.createDataFrame([(_latest(spark, base)[0] + 1, folder)], "number long, folder string")
    record.coalesce(1).write.mode("append").json(f"{base}/versions")
    return f"{base}/{folder}"


def current_version(spark: SparkSession, base: str) -> str:
    """The path of the current version in the folder ``base``."""
    folder = _latest(spark, base)[1]
    if folder is None:
        raise FileNotFoundError(f"{base} holds no version yet")
    return f"{base}/{folder}"


def replace_table(df: DataFrame, base: str, partition_by: str | None = None) -> DataFrame:
    """Make ``df`` the current version of the table in the folder ``base``,
    stored by the values of ``partition_by``, and return it as stored.

    Rows of one value are brought together first, in parts of a suitable
    size, so a value neither becomes one file per task nor one task.
    """
    rows = df.hint("rebalance", partition_by) if partition_by else df
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    path = replace_version(df.sparkSession, base, writer.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def current_table(spark: SparkSession, base: str) -> DataFrame:
    """The current version of the table in the folder ``base``."""
    return spark.read.parquet(current_version(spark, base))
