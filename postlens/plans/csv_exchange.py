"""Exchanging the post table as CSV files: a single-file round trip and a
split into a fixed number of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schema import POSTS_COLUMNS, POSTS_SCHEMA
from postlens.session import new_work_dir
from postlens.sources.csv_files import cast_by_name, csv_scan_strings, csv_write, csv_write_partitioned
from postlens.sources.tables import read_posts


def posts_csv_roundtrip(spark: SparkSession, posts: DataFrame, path: str) -> DataFrame:
    """Write the posts as one CSV file with a header into the new folder
    ``path`` and read it back, binding columns by header name. Each run of
    the job writes a fresh folder, so earlier output is never read back. Every
    field is quoted, so commas, quotes, line breaks and edge spaces survive;
    an empty text reads back as null."""
    csv_write(posts.select(*POSTS_COLUMNS), path)
    return cast_by_name(csv_scan_strings(spark, path), POSTS_SCHEMA)


def posts_csv_partitioned(spark: SparkSession, posts: DataFrame, path: str, n: int = 8) -> DataFrame:
    """Write the posts as ``n`` CSV files with headers, then report each
    file's number, in order of their names, and its data-row count."""
    csv_write_partitioned(posts.select(*POSTS_COLUMNS), path, n)
    back = _record_starts(spark, path) if posts.filter("PostId IS NULL").isEmpty() else csv_scan_strings(spark, path)
    names = sorted(file.rsplit("/", 1)[-1] for file in back.inputFiles())
    files = spark.createDataFrame(list(enumerate(names)), "file_no int, file_name string")
    rows = back.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
    return files.join(rows, "file_name", "left").select("file_no", F.coalesce("rows", F.lit(0)).alias("rows"))


def _record_starts(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every post in CSV files whose fields are all quoted.

    Within a field, a quote is doubled or ends the field. So only a post's id
    can begin a line with one quote and a number. Unlike whole records, lines
    can be read in parts of a file, however long it is."""
    return spark.read.text(path, lineSep="\n").filter(F.col("value").rlike('^"-?[0-9]'))


def posts_csv_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    return posts_csv_roundtrip(spark, read_posts(spark, root), new_work_dir(spark, "posts-csv"))


def posts_csv_partitioned_job(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    return posts_csv_partitioned(spark, read_posts(spark, root), new_work_dir(spark, "posts-csv-parts"), n)


# DuckDB SQL stating what the single-file round trip returns: the posts
# rows, with empty text read back as null.
POSTS_CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    f"nullif({f.name}, '') AS {f.name}" if f.dataType.typeName() == "string" else f.name for f in POSTS_SCHEMA.fields
) + " FROM posts"
