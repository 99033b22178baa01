"""Readers for the Parquet tables the jobs start from.

Each reader returns a lazy DataFrame; Catalyst prunes the columns a job does
not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    """The raw post dump: fifteen columns, dates as text, ids not unique."""
    return read_table(spark, root, "posts")


def read_language_table(spark: SparkSession, root: str) -> DataFrame:
    """The scraped language comparison table, all text, ordered by row_idx."""
    return read_table(spark, root, "language_table")


def read_post_exports(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV export files as they arrived: export_id, file_name, arrived_at, payload."""
    return read_table(spark, root, "post_exports")


def read_language_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetched revisions of language comparison web pages."""
    return read_table(spark, root, "language_pages")
