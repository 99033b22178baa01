"""Association rules between tags: which tags, alone or together, make a
further one likely on the same post.

A post has at most five tags, so it holds at most 31 sets of them. Posts are
first counted by their whole set, and tags that are too rare to be in any
rule are left out, before the sets within are listed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.plans.post_reports import post_tag_sets
from postlens.schema import TAG_COLUMNS
from postlens.sources.tables import read_posts

MIN_SUPPORT = "0.001"
MIN_CONFIDENCE = "0.1"


def _subsets(tags: Column) -> Column:
    """Every non-empty subset of an array of at most five tags, in its order."""
    masks = F.sequence(F.lit(1), F.shiftleft(F.lit(1), len(TAG_COLUMNS)) - 1)
    held = F.filter(masks, lambda m: m < F.pow(F.lit(2), F.size(tags)))
    return F.transform(held, lambda m: F.filter(tags, lambda _, i: F.floor(m / F.pow(F.lit(2), i)) % 2 == 1))


def tag_set_counts(posts: DataFrame, least: int) -> DataFrame:
    """tags and posts: every set of tags that at least ``least`` rows hold."""
    whole = post_tag_sets(posts).groupBy("tags").agg(F.count(F.lit(1)).alias("posts")).filter(F.size("tags") > 0)
    used = whole.select(F.explode("tags").alias("tag"), "posts").groupBy("tag").agg(F.sum("posts").alias("n"))
    # At most five tags per post and ``least`` posts per tag bound their
    # number: with the default support there are no more than 5,000.
    frequent = F.broadcast(used.filter(F.col("n") >= least).select("tag"))
    # Each row of ``whole`` keeps its frequent tags, in their order.
    kept = (
        whole.select("tags", "posts", F.explode("tags").alias("tag")).join(frequent, "tag")
        .groupBy("tags", "posts").agg(F.array_sort(F.collect_list("tag")).alias("kept"))
    )
    return (
        kept.select(F.explode(_subsets(F.col("kept"))).alias("tags"), "posts")
        .groupBy("tags").agg(F.sum("posts").alias("posts")).filter(F.col("posts") >= least)
    )


def tag_association_rules(posts: DataFrame, min_support: str = MIN_SUPPORT, min_confidence: str = MIN_CONFIDENCE) -> DataFrame:
    """One row per antecedent, a set of tags in code point order, and
    consequent, a further tag, with the posts that hold all of them.

    The limits are decimal numbers as text, so that a value exactly at its
    limit is decided on whole counts and not on rounded quotients."""
    support, confidence = Fraction(min_support), Fraction(min_confidence)
    n = posts.count()
    least = max(1, -(-n * support.numerator // support.denominator))
    counts = tag_set_counts(posts, least)
    rules = counts.filter(F.size("tags") > 1).select("posts", "tags", F.explode("tags").alias("consequent")).select(
        "posts", "consequent", F.array_remove("tags", F.col("consequent")).alias("antecedent")
    )
    held = counts.select(F.col("tags").alias("antecedent"), F.col("posts").alias("antecedent_posts"))
    singles = counts.filter(F.size("tags") == 1).select(F.get("tags", F.lit(0)).alias("consequent"), F.col("posts").alias("consequent_posts"))
    likely = F.col("posts") * confidence.denominator >= F.col("antecedent_posts") * confidence.numerator
    share = F.col("posts") / F.col("antecedent_posts")
    return rules.join(held, "antecedent").filter(likely).join(singles, "consequent").select(
        "antecedent", "consequent", "posts", (F.col("posts") / F.lit(n)).alias("support"), share.alias("confidence"),
        (share / (F.col("consequent_posts") / F.lit(n))).alias("lift"),
    )


def tag_association_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_association_rules(read_posts(spark, root))


# DuckDB SQL stating the rules: the row number of each post stands for it,
# and sets are grown one tag at a time.
TAG_ASSOCIATION_RULES_SQL = """
WITH RECURSIVE held AS (
  SELECT DISTINCT row, tag FROM (
    SELECT row_number() OVER () AS row, unnest([Tag1, Tag2, Tag3, Tag4, Tag5]) AS tag FROM posts
  ) WHERE tag IS NOT NULL AND tag <> ''
),
sets AS (
  SELECT row, [tag] AS tags, tag AS last FROM held
  UNION ALL
  SELECT s.row, list_append(s.tags, h.tag), h.tag FROM sets s JOIN held h ON h.row = s.row AND h.tag > s.last
),
counts AS (SELECT tags, count(*) AS posts FROM sets GROUP BY tags),
total AS (SELECT count(*) AS n FROM posts)
SELECT list_filter(c.tags, lambda t: t <> r.tags[1]) AS antecedent, r.tags[1] AS consequent, c.posts,
       c.posts / n AS support, c.posts / a.posts AS confidence, (c.posts / a.posts) / (r.posts / n) AS lift
FROM counts c JOIN counts r ON len(r.tags) = 1 AND len(c.tags) > 1 AND list_contains(c.tags, r.tags[1])
JOIN counts a ON a.tags = list_filter(c.tags, lambda t: t <> r.tags[1]), total
WHERE c.posts * 1000 >= n AND c.posts * 10 >= a.posts"""
