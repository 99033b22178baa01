"""Streaming jobs over a folder of tables: each runs its stream until every
file present has been consumed, then returns the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.plans.export_ingest import read_daily_arrivals, read_ingested_posts
from postlens.plans.languages import prepare_languages
from postlens.session import new_work_dir
from postlens.sources.tables import read_language_table
from postlens.streaming.author_sessions import stream_author_sessions
from postlens.streaming.exports_stream import (
    stream_exports_to_tables,
    stream_hourly_status_windows,
    stream_status_profile,
)


def _stream_source(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    """The folder to watch and the names of a table's files in it, for a
    table stored as one file or as a folder of files."""
    path = f"{root}/{table}.parquet"
    if any(file.endswith(f"/{table}.parquet") for file in spark.read.parquet(path).inputFiles()):
        return root, f"{table}.parquet"
    return path, "*.parquet"


def stream_post_exports_to_table_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "export-stream")
    source, pattern = _stream_source(spark, root, "post_exports")
    stream_exports_to_tables(spark, source, f"{work}/tables", f"{work}/checkpoint", file_pattern=pattern)
    return read_ingested_posts(spark, f"{work}/tables")


def stream_daily_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "export-stream")
    source, pattern = _stream_source(spark, root, "post_exports")
    stream_exports_to_tables(spark, source, f"{work}/tables", f"{work}/checkpoint", file_pattern=pattern)
    return read_daily_arrivals(spark, f"{work}/tables")


def stream_hourly_status_windows_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "hourly-windows")
    source, pattern = _stream_source(spark, root, "post_exports")
    return stream_hourly_status_windows(
        spark, source, f"{work}/out", f"{work}/checkpoint", file_pattern=pattern
    )


def incremental_status_profile_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "status-stream")
    languages = prepare_languages(read_language_table(spark, root))
    source, pattern = _stream_source(spark, root, "posts")
    return stream_status_profile(spark, source, languages, f"{work}/out", f"{work}/checkpoint", file_pattern=pattern)


def stream_author_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "author-sessions")
    source, pattern = _stream_source(spark, root, "posts")
    return stream_author_sessions(spark, source, f"{work}/tables", f"{work}/checkpoint", file_pattern=pattern)
