"""Language comparison pages: table extraction, a per-page fetch report,
and rebuilding the raw language table from the latest usable page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.plans.languages import prepare_languages
from postlens.schema import LANGUAGE_RAW_TO_PREPARED
from postlens.sources.html_tables import html_table_cells, html_table_shapes, table_as_rows
from postlens.sources.tables import read_language_pages

# Index of the comparison table among a page's tables.
COMPARISON_TABLE = 1


def html_table_extract(pages: DataFrame) -> DataFrame:
    """Every cell of every table of the successfully fetched pages."""
    return html_table_cells(pages.filter(F.col("http_status") == 200))


def page_fetch_report(pages: DataFrame, table_idx: int = COMPARISON_TABLE) -> DataFrame:
    """Per page: status, number of tables, data rows of the comparison table,
    and whether the page is usable (fetched and holding that table)."""
    shapes = html_table_shapes(pages).groupBy("page_id").agg(
        F.count(F.lit(1)).cast("int").alias("tables"),
        F.max(F.when(F.col("table_idx") == table_idx, F.greatest(F.col("rows") - 1, F.lit(0)))).cast("int").alias("comparison_rows"),
    )
    out = pages.select("page_id", "http_status").join(shapes, "page_id", "left")
    tables = F.coalesce(F.col("tables"), F.lit(0)).cast("int")
    return out.select(
        "page_id",
        "http_status",
        tables.alias("tables"),
        "comparison_rows",
        ((F.col("http_status") == 200) & (tables >= table_idx + 1)).alias("usable"),
    )


def language_table_from_pages(pages: DataFrame, table_idx: int = COMPARISON_TABLE) -> DataFrame:
    """The raw language table (same columns as the scraped table) taken from
    the most recently fetched usable page. Columns bind by header text."""
    usable = pages.filter(F.col("http_status") == 200).select("page_id", "fetched_at", "html")
    cells = html_table_cells(usable).filter(F.col("table_idx") == table_idx)
    rows = table_as_rows(cells)
    # The latest page holding the table: one global max_by, partial on
    # every task, instead of ranking all pages in one task.
    latest = (
        rows.select("page_id")
        .distinct()
        .join(usable.select("page_id", "fetched_at"), "page_id")
        .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    )
    picked = rows.join(latest, "page_id", "left_semi")
    return picked.select(
        (F.col("row_idx") - 1).cast("long").alias("row_idx"),
        *[F.col("cells").getItem(header).alias(raw) for raw, header in LANGUAGE_RAW_TO_PREPARED.items()],
    )


def html_table_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return html_table_extract(read_language_pages(spark, root))


def page_fetch_report_job(spark: SparkSession, root: str) -> DataFrame:
    return page_fetch_report(read_language_pages(spark, root))


def languages_from_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """The prepared language dimension built from the fetched pages."""
    return prepare_languages(language_table_from_pages(read_language_pages(spark, root)))
