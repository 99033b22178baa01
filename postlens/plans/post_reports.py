"""Reports over the post dump: per hour, month, tag, author and status.

Every report is a projection followed by one hash aggregate; partial
aggregation on the map side means a hot tag or author adds one record per
task to the shuffle, not its rows. Only needed columns are read: a report
that does not count words never reads the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.dates import days_between, hours_between, parse_any_date, try_parse_mdy
from postlens.functions.text import count_words, replace_crlf, title_terms
from postlens.operators.aggregates import group_sum, nan_to_null
from postlens.plans.languages import (
    LAST_PER_NAME_CTE,
    PREPARED_LANGUAGES_CTE,
    languages_last_per_name,
    prepare_languages,
)
from postlens.plans.sql_text import any_date, hours_between as hours_between_sql, mdy, word_count
from postlens.plans.status_profiles import posts_language_lookup
from postlens.schema import FLAGS, TAG_COLUMNS
from postlens.sources.tables import read_language_table, read_posts


def _c(name: str):
    return F.col(f"`{name}`")


# Row-level derivations ---------------------------------------------------------


def post_dates_parsed(posts: DataFrame) -> DataFrame:
    """PostId, zone-less creation time (null when it does not parse) and its hour."""
    created = try_parse_mdy("PostCreationDate")
    return posts.select("PostId", created.alias("created_at")).withColumn("hour", F.hour("created_at"))


def owner_creation_dates_any_format(posts: DataFrame) -> DataFrame:
    """PostId, OwnerUserId and the author sign-up time read from any of the
    supported formats."""
    return posts.select("PostId", "OwnerUserId", parse_any_date("OwnerCreationDate").alias("owner_created_at"))


def body_word_counts(posts: DataFrame) -> DataFrame:
    return posts.select("PostId", count_words("BodyMarkdown").alias("word_count"))


def body_crlf_normalized(posts: DataFrame) -> DataFrame:
    return posts.select("PostId", replace_crlf("BodyMarkdown").alias("body"))


# Grouped reports --------------------------------------------------------------


def posts_per_hour_by_status(posts: DataFrame) -> DataFrame:
    """Post count and mean body word count per creation hour and status."""
    return (
        posts.select(
            F.hour(try_parse_mdy("PostCreationDate")).alias("hour"),
            "OpenStatus",
            count_words("BodyMarkdown").alias("wc"),
        )
        .groupBy("hour", "OpenStatus")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("wc").alias("mean_words"))
    )


def monthly_tag_trend(posts: DataFrame) -> DataFrame:
    """Posts per calendar month and main tag, and the tag's share of the month.
    The share's window runs over the aggregated (month, tag) rows only."""
    per_tag = (
        posts.select(try_parse_mdy("PostCreationDate").alias("created_at"), "Tag1")
        .filter(F.col("created_at").isNotNull())
        .groupBy(F.to_date(F.date_trunc("month", "created_at")).alias("month"), "Tag1")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    month_total = F.sum("posts").over(Window.partitionBy("month"))
    return per_tag.withColumn("share", F.col("posts") / month_total)


def close_delay_by_status(posts: DataFrame) -> DataFrame:
    """Mean and maximum hours from posting to closing, per status."""
    delay = hours_between(try_parse_mdy("PostClosedDate"), try_parse_mdy("PostCreationDate"))
    return (
        posts.select("OpenStatus", delay.alias("delay"))
        .filter(F.col("delay").isNotNull())
        .groupBy("OpenStatus")
        .agg(
            F.count(F.lit(1)).alias("closed_posts"),
            F.avg("delay").alias("mean_delay_hours"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def close_rate_by_language(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Share of closed posts per known language (exact name match)."""
    names = languages_last_per_name(languages.select("row_idx", "Language")).select("Language")
    per_tag = posts.groupBy("Tag1").agg(
        F.count(F.lit(1)).alias("posts"), F.count("PostClosedDate").alias("closed")
    )
    return per_tag.join(names, per_tag["Tag1"] == names["Language"], "inner").select(
        "Language", "posts", "closed", (F.col("closed") / F.col("posts")).alias("closed_share")
    )


def owner_activity(posts: DataFrame) -> DataFrame:
    """Per author: rows, distinct posts, first and last post time, mean reputation."""
    created = try_parse_mdy("PostCreationDate")
    return (
        posts.filter(F.col("OwnerUserId").isNotNull())
        .select("OwnerUserId", "PostId", created.alias("created_at"), nan_to_null(F.col("ReputationAtPostCreation")).alias("rep"))
        .groupBy("OwnerUserId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("PostId").alias("distinct_posts"),
            F.min("created_at").alias("first_post"),
            F.max("created_at").alias("last_post"),
            F.avg("rep").alias("mean_reputation"),
        )
    )


def post_tag_sets(posts: DataFrame) -> DataFrame:
    """Each row's distinct, sorted tags among Tag1..Tag5 (null and '' ignored)."""
    tags = F.array(*[F.col(t) for t in TAG_COLUMNS])
    clean = F.array_sort(F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (t != F.lit("")))))
    return posts.select(clean.alias("tags"))


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Rows containing each unordered pair of different tags. A row holds at
    most five tags, so it yields at most ten pairs."""
    sets = post_tag_sets(posts)
    pairs = F.flatten(
        F.transform(
            "tags",
            lambda a, i: F.transform(F.slice("tags", i + 2, 5), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def unmatched_tags(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Main tags matching no language exactly, their post counts, and whether
    a trimmed, lower-cased form would match. Tags are counted before the
    anti join, so only distinct tags meet the dimension."""
    names = languages.select("Language").distinct()
    per_tag = posts.filter(F.col("Tag1").isNotNull()).groupBy("Tag1").agg(F.count(F.lit(1)).alias("posts"))
    unmatched = per_tag.join(names, per_tag["Tag1"] == names["Language"], "left_anti")
    near = names.select(F.col("Language").alias("near_language"))
    return unmatched.join(
        near, F.lower(F.trim(unmatched["Tag1"])) == near["near_language"], "left"
    ).select("Tag1", "posts", F.col("near_language").isNotNull().alias("near_match"))


def top_tags(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k most used main tags; ties broken by tag text ascending. Spark
    plans the limit as a per-task top-k, so no global sort is needed."""
    counts = posts.filter(F.col("Tag1").isNotNull()).groupBy("Tag1").agg(F.count(F.lit(1)).alias("posts"))
    top = counts.orderBy(F.desc("posts"), F.asc("Tag1")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("posts"), F.asc("Tag1")))
    return top.select(rank.cast("int").alias("rank"), "Tag1", "posts")


def word_count_by_tag(posts: DataFrame) -> DataFrame:
    """Body length in words per main tag: mean, maximum and empty bodies."""
    wc = count_words("BodyMarkdown")
    empty = F.col("BodyMarkdown").isNull() | (F.col("BodyMarkdown") == F.lit(""))
    return (
        posts.select("Tag1", wc.alias("wc"), empty.alias("empty"))
        .groupBy("Tag1")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg("wc").alias("mean_words"),
            F.max("wc").alias("max_words"),
            F.count_if("empty").alias("null_bodies"),
        )
    )


def title_term_frequency(posts: DataFrame) -> DataFrame:
    """Occurrences of each title term and the number of titles containing it.
    Each title is reduced to (term, count) pairs before the shuffle."""
    terms = posts.filter(F.col("Title").isNotNull()).select(title_terms("Title").alias("terms"))
    per_title = F.transform(
        F.array_distinct("terms"),
        lambda t: F.struct(t.alias("term"), F.size(F.filter("terms", lambda x: x == t)).alias("n")),
    )
    return (
        terms.select(F.explode(per_title).alias("e"))
        .groupBy(F.col("e.term").alias("term"))
        .agg(F.sum("e.n").cast("long").alias("uses"), F.count(F.lit(1)).alias("posts"))
    )


def posts_per_paradigm(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Posts whose (looked-up) language supports each paradigm, and their share
    of all posts. One pass: nine sums in one global aggregate, then unpivot."""
    joined = posts_language_lookup(posts.select("Tag1"), languages)
    totals = joined.agg(
        F.count(F.lit(1)).alias("all_posts"),
        *[F.coalesce(F.sum(_c(f)), F.lit(0)).cast("long").alias(f"n{i}") for i, f in enumerate(FLAGS)],
    )
    stacked = totals.select(
        "all_posts",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("paradigm"), F.col(f"n{i}").alias("posts")) for i, f in enumerate(FLAGS)])
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.paradigm").alias("paradigm"),
        F.col("s.posts").alias("posts"),
        F.try_divide(F.col("s.posts").cast("double"), F.col("all_posts").cast("double")).alias("share"),
    )


def owner_tenure_by_status(posts: DataFrame) -> DataFrame:
    """How long authors had been members when posting, per status."""
    tenure = days_between(try_parse_mdy("PostCreationDate"), parse_any_date("OwnerCreationDate"))
    return (
        posts.select("OpenStatus", tenure.alias("tenure"))
        .filter(F.col("tenure").isNotNull())
        .groupBy("OpenStatus")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg("tenure").alias("mean_tenure_days"),
            F.avg(F.when(F.col("tenure") < 7, 1.0).otherwise(0.0)).alias("new_author_share"),
        )
    )


def tag_reputation_sum(posts: DataFrame) -> DataFrame:
    """Total author reputation at posting time per exact main tag."""
    return group_sum(posts.select("Tag1", "ReputationAtPostCreation"), "Tag1", "ReputationAtPostCreation", "reputation_sum")


# Jobs over a folder of tables -------------------------------------------------


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_posts(spark, root)


def _languages(spark: SparkSession, root: str) -> DataFrame:
    return prepare_languages(read_language_table(spark, root))


def post_dates_parsed_job(spark, root):
    return post_dates_parsed(_posts(spark, root))


def owner_creation_dates_any_format_job(spark, root):
    return owner_creation_dates_any_format(_posts(spark, root))


def body_word_counts_job(spark, root):
    return body_word_counts(_posts(spark, root))


def body_crlf_normalized_job(spark, root):
    return body_crlf_normalized(_posts(spark, root))


def posts_per_hour_by_status_job(spark, root):
    return posts_per_hour_by_status(_posts(spark, root))


def monthly_tag_trend_job(spark, root):
    return monthly_tag_trend(_posts(spark, root))


def close_delay_by_status_job(spark, root):
    return close_delay_by_status(_posts(spark, root))


def close_rate_by_language_job(spark, root):
    return close_rate_by_language(_posts(spark, root), _languages(spark, root))


def owner_activity_job(spark, root):
    return owner_activity(_posts(spark, root))


def tag_cooccurrence_job(spark, root):
    return tag_cooccurrence(_posts(spark, root))


def unmatched_tags_job(spark, root):
    return unmatched_tags(_posts(spark, root), _languages(spark, root))


def top_tags_job(spark, root, k: int = 20):
    return top_tags(_posts(spark, root), k)


def word_count_by_tag_job(spark, root):
    return word_count_by_tag(_posts(spark, root))


def title_term_frequency_job(spark, root):
    return title_term_frequency(_posts(spark, root))


def posts_per_paradigm_job(spark, root):
    return posts_per_paradigm(_posts(spark, root), _languages(spark, root))


def owner_tenure_by_status_job(spark, root):
    return owner_tenure_by_status(_posts(spark, root))


def tag_reputation_sum_job(spark, root):
    return tag_reputation_sum(_posts(spark, root))


# DuckDB SQL stating each report over the tables registered under their
# names (``posts``, ``language_table``).
POST_DATES_PARSED_SQL = f"""
SELECT PostId, {mdy('PostCreationDate')} AS created_at, hour({mdy('PostCreationDate')})::INTEGER AS hour FROM posts"""

OWNER_CREATION_DATES_ANY_FORMAT_SQL = f"""
SELECT PostId, OwnerUserId, {any_date('OwnerCreationDate')} AS owner_created_at FROM posts"""

BODY_WORD_COUNTS_SQL = f"SELECT PostId, {word_count('BodyMarkdown')} AS word_count FROM posts"

BODY_CRLF_NORMALIZED_SQL = "SELECT PostId, replace(BodyMarkdown, chr(13) || chr(10), ' ') AS body FROM posts"

POSTS_PER_HOUR_BY_STATUS_SQL = f"""
SELECT hour({mdy('PostCreationDate')})::INTEGER AS hour, OpenStatus, count(*) AS posts,
       avg({word_count('BodyMarkdown')}) AS mean_words
FROM posts GROUP BY 1, 2"""

MONTHLY_TAG_TREND_SQL = f"""
WITH r AS (SELECT date_trunc('month', {mdy('PostCreationDate')})::DATE AS month, Tag1 FROM posts),
c AS (SELECT month, Tag1, count(*) AS posts FROM r WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT month, Tag1, posts, posts / sum(posts) OVER (PARTITION BY month) AS share FROM c"""

CLOSE_DELAY_BY_STATUS_SQL = f"""
WITH d AS (SELECT OpenStatus, {hours_between_sql(mdy('PostClosedDate'), mdy('PostCreationDate'))} AS delay FROM posts)
SELECT OpenStatus, count(*) AS closed_posts, avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM d WHERE delay IS NOT NULL GROUP BY 1"""

CLOSE_RATE_BY_LANGUAGE_SQL = "WITH " + LAST_PER_NAME_CTE + """
SELECT l."Language", count(*) AS posts, count(p.PostClosedDate) AS closed,
       count(p.PostClosedDate) / count(*) AS closed_share
FROM posts p JOIN last_lang l ON p.Tag1 = l."Language" GROUP BY 1"""

OWNER_ACTIVITY_SQL = f"""
SELECT OwnerUserId, count(*) AS "rows", count(DISTINCT PostId) AS distinct_posts,
       min({mdy('PostCreationDate')}) AS first_post, max({mdy('PostCreationDate')}) AS last_post,
       avg(ReputationAtPostCreation) AS mean_reputation
FROM posts WHERE OwnerUserId IS NOT NULL GROUP BY 1"""

TAG_COOCCURRENCE_SQL = """
WITH s AS (SELECT row_number() OVER () AS rid,
                  list_distinct(list_filter([Tag1, Tag2, Tag3, Tag4, Tag5], lambda x: x IS NOT NULL AND x <> '')) AS tags
           FROM posts),
u AS (SELECT rid, unnest(tags) AS t FROM s)
SELECT a.t AS tag_a, b.t AS tag_b, count(*) AS posts FROM u a JOIN u b ON a.rid = b.rid AND a.t < b.t GROUP BY 1, 2"""

UNMATCHED_TAGS_SQL = "WITH " + PREPARED_LANGUAGES_CTE + """,
c AS (SELECT Tag1, count(*) AS posts FROM posts WHERE Tag1 IS NOT NULL GROUP BY 1)
SELECT Tag1, posts, EXISTS (SELECT 1 FROM lang WHERE "Language" = lower(trim(c.Tag1))) AS near_match
FROM c WHERE NOT EXISTS (SELECT 1 FROM lang WHERE "Language" = c.Tag1)"""

TOP_TAGS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, Tag1)::INTEGER AS rank, Tag1, count(*) AS posts
FROM posts WHERE Tag1 IS NOT NULL GROUP BY Tag1 QUALIFY rank <= 20"""

WORD_COUNT_BY_TAG_SQL = f"""
SELECT Tag1, count(*) AS posts, avg(wc) AS mean_words, max(wc) AS max_words,
       count(*) FILTER (WHERE BodyMarkdown IS NULL OR BodyMarkdown = '') AS null_bodies
FROM (SELECT Tag1, BodyMarkdown, {word_count('BodyMarkdown')} AS wc FROM posts) GROUP BY 1"""

TITLE_TERM_FREQUENCY_SQL = r"""
WITH t AS (SELECT row_number() OVER () AS rid, regexp_extract_all(Title, '[\p{L}\p{Nd}]+') AS terms
           FROM posts WHERE Title IS NOT NULL),
u AS (SELECT rid, lower(unnest(terms)) AS term FROM t)
SELECT term, count(*) AS uses, count(DISTINCT rid) AS posts FROM u GROUP BY 1"""

POSTS_PER_PARADIGM_SQL = "WITH " + LAST_PER_NAME_CTE + """,
j AS (SELECT l.* FROM posts p LEFT JOIN last_lang l ON p.Tag1 = l."Language"),
n AS (SELECT count(*) AS total FROM posts)
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS paradigm, coalesce(sum(\"{f}\"), 0)::BIGINT AS posts, "
    f"coalesce(sum(\"{f}\"), 0) / any_value(n.total) AS share FROM j, n"
    for f in FLAGS
)

OWNER_TENURE_BY_STATUS_SQL = f"""
WITH t AS (SELECT OpenStatus,
                  (epoch_us({mdy('PostCreationDate')}) - epoch_us({any_date('OwnerCreationDate')})) / 86400000000.0 AS tenure
           FROM posts)
SELECT OpenStatus, count(*) AS posts, avg(tenure) AS mean_tenure_days,
       avg(CASE WHEN tenure < 7 THEN 1.0 ELSE 0.0 END) AS new_author_share
FROM t WHERE tenure IS NOT NULL GROUP BY 1"""

TAG_REPUTATION_SUM_SQL = """
SELECT Tag1, coalesce(sum(ReputationAtPostCreation), 0)::DOUBLE AS reputation_sum FROM posts GROUP BY 1"""
