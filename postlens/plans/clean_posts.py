"""The typed, deduplicated posts table that reports can start from, stored
by month of creation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import parse_any_date, try_parse_mdy
from postlens.functions.text import canonical
from postlens.plans.sql_text import any_date, mdy
from postlens.schema import KNOWN_STATUSES, POSTS_COLUMNS, TAG_COLUMNS
from postlens.session import new_work_dir
from postlens.sources.tables import read_posts
from postlens.sources.versions import replace_table


def clean_posts(posts: DataFrame) -> DataFrame:
    """One row per different version of a post: dates as timestamps, tags in
    one spelling and one array, and a status only where it is a known one.
    Rows that are equal in every column are one version."""
    created = try_parse_mdy("PostCreationDate")
    tags = F.array(*[canonical(t) for t in TAG_COLUMNS])
    main, status = canonical("Tag1"), canonical("OpenStatus")
    return posts.select(*POSTS_COLUMNS).distinct().select(
        "PostId", "OwnerUserId", created.alias("created_at"), F.trunc(F.to_date(created), "month").alias("month"),
        try_parse_mdy("PostClosedDate").alias("closed_at"), parse_any_date("OwnerCreationDate").alias("owner_created_at"),
        "ReputationAtPostCreation", "OwnerUndeletedAnswerCountAtPostTime", "Title", "BodyMarkdown",
        F.when(main != "", main).alias("main_tag"),
        F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (t != ""))).alias("tags"),
        F.when(status.isin(*KNOWN_STATUSES), status).alias("status"),
    )


def clean_posts_table(posts: DataFrame, base: str) -> DataFrame:
    """Replace the clean posts table in the folder ``base`` by one made from
    ``posts``, and return it."""
    return replace_table(clean_posts(posts), base, partition_by="month")


def clean_posts_table_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_posts_table(read_posts(spark, root), new_work_dir(spark, "clean-posts"))


# DuckDB SQL stating the clean posts.
_TAGS = ", ".join(f"lower(trim({t}, ' '))" for t in TAG_COLUMNS)
_KNOWN = ", ".join(f"'{s}'" for s in KNOWN_STATUSES)
CLEAN_POSTS_SQL = f"""
SELECT PostId, OwnerUserId, {mdy('PostCreationDate')} AS created_at,
       date_trunc('month', {mdy('PostCreationDate')})::DATE AS month, {mdy('PostClosedDate')} AS closed_at,
       {any_date('OwnerCreationDate')} AS owner_created_at, ReputationAtPostCreation, OwnerUndeletedAnswerCountAtPostTime,
       Title, BodyMarkdown, nullif(lower(trim(Tag1, ' ')), '') AS main_tag,
       list_filter([{_TAGS}], lambda t, i: t <> '' AND list_position([{_TAGS}], t) = i) AS tags,
       CASE WHEN lower(trim(OpenStatus, ' ')) IN ({_KNOWN}) THEN lower(trim(OpenStatus, ' ')) END AS status
FROM (SELECT DISTINCT * FROM posts)"""
