"""The status profile from CSV files to a CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postlens.plans.languages import prepare_languages
from postlens.plans.status_profiles import status_profile
from postlens.schema import LANGUAGE_RAW_TO_PREPARED, MEASURES, POSTS_SCHEMA
from postlens.sources.csv_files import cast_by_name, csv_scan_drop_malformed, csv_scan_files, csv_scan_strict, csv_write
from postlens.sources.versions import replace_version

RAW_LANGUAGES_SCHEMA = T.StructType(
    [T.StructField("row_idx", T.LongType()), *[T.StructField(c, T.StringType()) for c in LANGUAGE_RAW_TO_PREPARED]]
)
PROFILE_SCHEMA = T.StructType([T.StructField("OpenStatus", T.StringType()), *[T.StructField(m, T.DoubleType()) for m in MEASURES]])


def csv_status_profile(spark: SparkSession, posts_path: str, languages_path: str, out: str) -> DataFrame:
    """Read posts and the raw language table from CSV files, and write the
    status profile as one CSV file that replaces the earlier one in ``out``.

    Post files may differ in the order of their columns, and records that
    don't decode are left out. The language table is small and kept by hand,
    so a broken record in it is an error. Returns the profile as written."""
    posts = csv_scan_drop_malformed(spark, posts_path, POSTS_SCHEMA)
    languages = prepare_languages(csv_scan_strict(spark, languages_path, RAW_LANGUAGES_SCHEMA))
    profile = status_profile(posts, languages)
    written = replace_version(spark, out, lambda folder: csv_write(profile, folder))
    return cast_by_name(csv_scan_files(spark, written), PROFILE_SCHEMA)
