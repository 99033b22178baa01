"""What authors do over time: their history at each post, their sessions of
activity, and how many of them return.

A few authors may write a large share of all posts. Running totals are
therefore formed within single days and carried from day to day, so no task
ever sorts all posts of an author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import hours_between, try_parse_mdy
from postlens.operators.scans import totals_before
from postlens.plans.sql_text import hours_between as hours_between_sql
from postlens.plans.sql_text import mdy
from postlens.sources.tables import read_posts

SESSION_GAP_HOURS = 24


def author_posts(posts: DataFrame) -> DataFrame:
    """PostId, OwnerUserId, created_at and closed_at of posts whose author and
    creation time are known; copies and revisions that agree on all four are
    one row."""
    return (
        posts.select(
            "PostId",
            "OwnerUserId",
            try_parse_mdy("PostCreationDate").alias("created_at"),
            try_parse_mdy("PostClosedDate").alias("closed_at"),
        )
        .filter(F.col("OwnerUserId").isNotNull() & F.col("created_at").isNotNull())
        .distinct()
    )


def author_history_at_posting(posts: DataFrame) -> DataFrame:
    """What was known of each post's author when it was written: earlier
    posts, how many of them had been closed by then, and the hours since the
    last one. Posts of the same second don't count for each other.

    A closing counts from the later of its own time and the post's creation,
    which makes "written and closed before" a single moment to compare with.
    """
    own = author_posts(posts)
    written = F.struct(F.col("created_at").alias("at"), F.lit(1).alias("posts"), F.lit(0).alias("closed"), F.col("created_at").alias("last"))
    closed = F.struct(
        F.greatest("created_at", "closed_at").alias("at"), F.lit(0).alias("posts"), F.lit(1).alias("closed"),
        F.lit(None).cast("timestamp_ntz").alias("last"),
    )
    moments = (
        own.select("OwnerUserId", F.explode(F.array(written, F.when(F.col("closed_at").isNotNull(), closed))).alias("e"))
        .filter("e IS NOT NULL")
        .groupBy("OwnerUserId", F.col("e.at").alias("at"))
        .agg(F.sum("e.posts").alias("posts"), F.sum("e.closed").alias("closed"), F.max("e.last").alias("last"))
        .withColumn("day", F.to_date("at"))
    )
    known = totals_before(moments, ["OwnerUserId"], "day", "at", sums=["posts", "closed"], maxima=["last"])
    known = known.filter("posts > 0").withColumnRenamed("at", "created_at")
    return own.join(known, ["OwnerUserId", "created_at"]).select(
        "PostId",
        "OwnerUserId",
        "created_at",
        "closed_at",
        F.coalesce("posts_before", F.lit(0)).cast("long").alias("earlier_posts"),
        F.coalesce("closed_before", F.lit(0)).cast("long").alias("earlier_closed"),
        hours_between(F.col("created_at"), F.col("last_before")).alias("hours_since_previous"),
    )


def sessions_of(events: DataFrame, gap_hours: float = SESSION_GAP_HOURS) -> DataFrame:
    """Sessions of ``events`` (OwnerUserId, created_at, PostId): stretches in
    which each post comes less than ``gap_hours`` after the one before.
    Repeated events change nothing."""
    posts = events.select("OwnerUserId", F.to_date("created_at").alias("day"), "created_at", "PostId").distinct()
    # The steps below read these rows several times. As they are dealt by day here, the
    # posts are read and parsed only once.
    posts = posts.repartition("OwnerUserId", "day")
    posts = totals_before(posts, ["OwnerUserId"], "day", ["created_at", "PostId"], maxima=["created_at"])
    pause = hours_between(F.col("created_at"), F.col("created_at_before"))
    begins = F.when(F.col("created_at_before").isNull() | (pause >= gap_hours), F.col("created_at"))
    posts = posts.select("OwnerUserId", "day", "created_at", "PostId", begins.alias("begin"))
    posts = totals_before(posts, ["OwnerUserId"], "day", ["created_at", "PostId"], maxima=["begin"])
    posts = posts.select("OwnerUserId", F.coalesce("begin", "begin_before").alias("session_start"), "PostId", "created_at")
    # Hardly any row repeats within a task, so rows are dealt first and then grouped.
    return (
        posts.repartition("OwnerUserId", "session_start", "PostId")
        .groupBy("OwnerUserId", "session_start")
        .agg(F.max("created_at").alias("session_end"), F.count_distinct("PostId").alias("posts"))
    )


def author_sessions(posts: DataFrame, gap_hours: float = SESSION_GAP_HOURS) -> DataFrame:
    """Each author's sessions of activity: first and last post time, and how
    many different posts they hold."""
    return sessions_of(author_posts(posts).select("OwnerUserId", "created_at", "PostId"), gap_hours)


def author_retention(posts: DataFrame) -> DataFrame:
    """Authors by the month of their first post: how many of each cohort
    posted again in each later month.

    Months are counted as whole numbers since year 0, and posts are reduced
    to one row per author and month before anything is compared."""
    created = try_parse_mdy("PostCreationDate")
    active = (
        posts.select("OwnerUserId", (12 * F.year(created) + F.month(created) - 1).alias("month"))
        .filter(F.col("OwnerUserId").isNotNull() & F.col("month").isNotNull())
        .groupBy("OwnerUserId")
        .agg(F.collect_set("month").alias("months"))
    )
    cohort = F.array_min("months")
    per_month = active.select(cohort.alias("cohort"), F.explode("months").alias("month")).groupBy(
        "cohort", (F.col("month") - F.col("cohort")).cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_authors"))
    # Every author is active in the first month, so its count is the cohort's.
    sizes = per_month.filter("months_since = 0").select("cohort", F.col("active_authors").alias("cohort_authors"))
    return per_month.join(sizes, "cohort").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        "months_since",
        "cohort_authors",
        "active_authors",
        (F.col("active_authors") / F.col("cohort_authors")).alias("retention"),
    )


# Jobs over a folder of tables -------------------------------------------------


def author_history_at_posting_job(spark: SparkSession, root: str) -> DataFrame:
    return author_history_at_posting(read_posts(spark, root))


def author_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return author_sessions(read_posts(spark, root))


def author_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return author_retention(read_posts(spark, root))


# DuckDB SQL stating each report over the table ``posts``.
_OWN = f"""
own AS (
  SELECT DISTINCT PostId, OwnerUserId, {mdy('PostCreationDate')} AS created_at, {mdy('PostClosedDate')} AS closed_at
  FROM posts WHERE OwnerUserId IS NOT NULL AND {mdy('PostCreationDate')} IS NOT NULL
)"""

AUTHOR_HISTORY_AT_POSTING_SQL = f"""
WITH {_OWN}
SELECT p.PostId, p.OwnerUserId, p.created_at, p.closed_at,
       count(e.PostId) AS earlier_posts,
       count(*) FILTER (e.closed_at < p.created_at) AS earlier_closed,
       {hours_between_sql('p.created_at', 'max(e.created_at)')} AS hours_since_previous
FROM own p LEFT JOIN own e ON e.OwnerUserId = p.OwnerUserId AND e.created_at < p.created_at
GROUP BY p.PostId, p.OwnerUserId, p.created_at, p.closed_at"""

AUTHOR_SESSIONS_SQL = f"""
WITH {_OWN},
marked AS (
  SELECT *, lag(created_at) OVER (PARTITION BY OwnerUserId ORDER BY created_at) AS previous FROM own
),
numbered AS (
  SELECT *, sum(CASE WHEN previous IS NULL OR created_at - previous >= INTERVAL {SESSION_GAP_HOURS} HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY OwnerUserId ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT OwnerUserId, min(created_at) AS session_start, max(created_at) AS session_end, count(DISTINCT PostId) AS posts
FROM numbered GROUP BY OwnerUserId, session"""

AUTHOR_RETENTION_SQL = f"""
WITH {_OWN},
active AS (SELECT DISTINCT OwnerUserId, date_trunc('month', created_at)::DATE AS month FROM own),
first AS (SELECT OwnerUserId, min(month) AS cohort_month FROM active GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_authors FROM first GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_authors,
       count(*) AS active_authors, count(*) / cohort_authors AS retention
FROM active JOIN first USING (OwnerUserId) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_authors"""
