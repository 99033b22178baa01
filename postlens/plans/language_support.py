"""Which paradigms a post's language was known to support when it was written.

Comparison pages are fetched again and again, and their entries change. Each
post takes the entry of its language from the last page fetched before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import try_parse_mdy, utc_wall_clock
from postlens.functions.text import regex_flag
from postlens.operators.scans import totals_before
from postlens.plans.pages import COMPARISON_TABLE
from postlens.schema import FLAGS
from postlens.sources.html_tables import html_table_cells, table_as_rows
from postlens.sources.tables import read_language_pages, read_posts


def language_entries(pages: DataFrame) -> DataFrame:
    """Every language row of every fetched comparison page: language in lower
    case, known_at (UTC wall clock), page_id, row_idx and the paradigm flags."""
    fetched = pages.filter("http_status = 200")
    cells = html_table_cells(fetched.select("page_id", "html")).filter(F.col("table_idx") == COMPARISON_TABLE)
    rows = table_as_rows(cells).join(fetched.select("page_id", utc_wall_clock("fetched_at").alias("known_at")), "page_id")
    return rows.select(
        F.lower(F.col("cells")["Language"]).alias("language"), "known_at", "page_id", "row_idx",
        *[regex_flag(F.col("cells")[f]).alias(f) for f in FLAGS],
    ).filter("language IS NOT NULL")


def language_support_at_posting(posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Each posts row with a creation time: PostId, Tag1, created_at, and the
    page_id, known_at and flags of the last entry of its language fetched
    before it (null without one). If a page lists a language twice, the later
    row counts.

    Entries and posts are put in one order of time per language, day by day,
    so neither all pages meet all posts nor all posts of a tag one task."""
    dated = posts.select("PostId", "Tag1", try_parse_mdy("PostCreationDate").alias("created_at")).filter("created_at IS NOT NULL")
    entry = F.struct("known_at", "page_id", "row_idx", *[F.col(f"`{f}`") for f in FLAGS])
    listed = entries.select(F.col("language").alias("Tag1"), F.col("known_at").alias("created_at"), entry.alias("entry"))
    moments = (
        listed.unionByName(dated.select("Tag1", "created_at"), allowMissingColumns=True)
        .groupBy("Tag1", "created_at").agg(F.max("entry").alias("entry"))
        .withColumn("day", F.to_date("created_at"))
    )
    known = totals_before(moments, ["Tag1"], "day", "created_at", maxima=["entry"])
    known = known.select("Tag1", "created_at", F.col("entry_before").alias("known"))
    return dated.join(known, ["Tag1", "created_at"], "left").select(
        "PostId", "Tag1", "created_at", "known.page_id", "known.known_at", *[F.col("known")[f].alias(f) for f in FLAGS]
    )


def language_support_at_posting_job(spark: SparkSession, root: str) -> DataFrame:
    return language_support_at_posting(read_posts(spark, root), language_entries(read_language_pages(spark, root)))
