"""Status profiles: for each post status, the mean author measures and the
share of posts written in a language with each paradigm.

Four join-and-fill semantics are offered, because they answer different
questions about unmatched tags and duplicate language names:

* ``status_profile`` - left join, every missing value counts as 0; a
  duplicated language name multiplies the post.
* ``status_profile_min_fill`` - left join, missing measures take the column
  minimum over the joined table.
* ``status_profile_matched`` - only posts whose tag is a known language.
* ``status_profile_lookup`` - each post counts once, the last duplicate
  language wins, an unmatched post adds 0, posts missing an author measure
  are skipped.

The post side is never shuffled by the join: the dimension is broadcast
after a size check, and the aggregate is partial on every map task, so
only one record per status and task crosses the network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.dates import try_parse_mdy
from postlens.functions.text import count_words
from postlens.operators.aggregates import (
    finalize_summary,
    group_mean,
    group_mean_zero_default,
    group_summary,
    merge_summaries,
    nan_to_null,
)
from postlens.operators.cleaning import fill_null_constant
from postlens.operators.joins import inner_join, left_join, lookup_join
from postlens.plans.languages import LAST_PER_NAME_CTE, PREPARED_LANGUAGES_CTE, languages_last_per_name, prepare_languages
from postlens.schema import AUTHOR_MEASURES, FLAGS, MEASURES, NATIVE_PROFILE_NAMES, POSTS_COLUMNS
from postlens.sources.exports import accepted_posts, decode_exports
from postlens.sources.tables import read_language_table, read_post_exports, read_posts

_PROFILE_INPUT = ["OpenStatus", "Tag1", *AUTHOR_MEASURES]


def _c(name: str):
    return F.col(f"`{name}`")


def _dimension(languages: DataFrame) -> DataFrame:
    return languages.select("Language", *[_c(f) for f in FLAGS])


def _ordered(df: DataFrame) -> DataFrame:
    """The profile sorted by status. It has one row per status, so it is
    sorted in a single partition; a global sort would first run a job to
    sample range boundaries."""
    cols = df.select("OpenStatus", *[_c(m).cast("double").alias(m) for m in MEASURES])
    return cols.coalesce(1).sortWithinPartitions("OpenStatus")


def status_profile(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Left join on Tag1 = Language, then zero fill across the whole row
    (a null status becomes '0'), then the mean of each measure per status."""
    joined = left_join(posts.select(*_PROFILE_INPUT), _dimension(languages), "Tag1", "Language")
    filled = fill_null_constant(joined)
    return _ordered(group_mean(filled, ["OpenStatus"], MEASURES))


def status_profile_min_fill(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Left join, then each null measure takes its column's minimum over the
    joined table; a null status stays its own group.

    The joined rows are read once: sums, counts and minima per status are
    enough to add as many minima as values are missing."""
    joined = left_join(posts.select(*_PROFILE_INPUT), _dimension(languages), "Tag1", "Language")
    parts = [F.count(F.lit(1)).alias("rows")]
    for i, m in enumerate(MEASURES):
        v = nan_to_null(_c(m))
        parts += [F.coalesce(F.sum(v), F.lit(0.0)).alias(f"sum{i}"), F.count(v).alias(f"n{i}"), F.min(v).alias(f"min{i}")]
    # One row per status is left, so the minimum over all of them is cheap.
    statuses = joined.groupBy("OpenStatus").agg(*parts)
    everywhere = Window.partitionBy(F.lit(0))
    filled = [
        F.when(F.col(f"n{i}") == F.col("rows"), F.col(f"sum{i}"))
        .otherwise(F.col(f"sum{i}") + (F.col("rows") - F.col(f"n{i}")) * F.min(f"min{i}").over(everywhere))
        for i in range(len(MEASURES))
    ]
    return _ordered(statuses.select("OpenStatus", *[(c / F.col("rows")).alias(m) for c, m in zip(filled, MEASURES, strict=True)]))


def status_profile_matched(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Inner join: means over posts whose tag is a known language only;
    missing author measures are skipped by the mean."""
    joined = inner_join(posts.select(*_PROFILE_INPUT), _dimension(languages), "Tag1", "Language")
    return _ordered(group_mean(joined, ["OpenStatus"], MEASURES))


def posts_language_lookup(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Each post with at most one language: the last row per name wins."""
    dimension = languages.select("row_idx", "Language", *[_c(f) for f in FLAGS])
    return lookup_join(posts, languages_last_per_name(dimension), "Tag1", "Language")


def _with_both_measures(posts: DataFrame) -> DataFrame:
    return posts.select(*_PROFILE_INPUT).filter(
        F.col("ReputationAtPostCreation").isNotNull()
        & ~F.isnan("ReputationAtPostCreation")
        & F.col("OwnerUndeletedAnswerCountAtPostTime").isNotNull()
        & ~F.isnan("OwnerUndeletedAnswerCountAtPostTime")
    )


def status_profile_lookup(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Each post counts once; the last duplicate language wins; an unmatched
    post adds 0 to every flag; posts without both author measures are
    dropped. The mean is sum over the group's row count (64-bit)."""
    joined = posts_language_lookup(_with_both_measures(posts), languages)
    return _ordered(group_mean_zero_default(joined, ["OpenStatus"], MEASURES))


def lookup_profile_summary(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """The lookup profile as a storable partial aggregate: per status, the
    row count and the sum of every measure (an unmatched post adds 0).
    Summaries of disjoint sets of posts merge exactly."""
    joined = posts_language_lookup(_with_both_measures(posts), languages)
    return group_summary(joined, ["OpenStatus"], MEASURES)


def status_profile_with_exports(posts: DataFrame, export_posts: DataFrame, languages: DataFrame) -> DataFrame:
    """The lookup profile over the post dump and the posts accepted from the
    export feed together, from one summary per source: each source is
    reduced to a few rows per status before the two meet, so a stored
    summary can be merged with a new one without reading its posts again."""
    summaries = [lookup_profile_summary(posts, languages), lookup_profile_summary(export_posts, languages)]
    merged = merge_summaries(summaries, ["OpenStatus"])
    return _ordered(finalize_summary(merged, ["OpenStatus"], MEASURES, zero_default=True))


def profile_rules_compared(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """The four profiles side by side, one row per status and measure, and
    whether they agree to within a millionth. A null status stays a key of
    its own, except under zero fill, which turns it into '0'."""
    rules = {
        "zero_fill": status_profile, "min_fill": status_profile_min_fill,
        "matched": status_profile_matched, "lookup": status_profile_lookup,
    }
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), _c(m).alias("value")) for m in MEASURES])
    stacked = [
        profile(posts, languages).select("OpenStatus", F.lit(rule).alias("rule"), F.explode(measures).alias("m"))
        for rule, profile in rules.items()
    ]
    values = [F.max(F.when(F.col("rule") == r, F.col("m.value"))).alias(r) for r in rules]
    rows = reduce(DataFrame.unionByName, stacked).groupBy("OpenStatus", F.col("m.measure").alias("measure")).agg(*values)
    low, high = F.least(*rules), F.greatest(*rules)
    complete = reduce(lambda a, b: a & b, [F.col(r).isNotNull() for r in rules])
    close = high - low <= 1e-6 * F.greatest(F.abs(high), F.abs(low))
    return rows.withColumn("agree", complete & F.coalesce(close, F.lit(False)))


def native_names(profile: DataFrame) -> DataFrame:
    """The status profile under the alternative output spellings."""
    return profile.select(
        *[_c(c).alias(NATIVE_PROFILE_NAMES.get(c, c)) for c in ["OpenStatus", *MEASURES]]
    )


def enriched_posts(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Posts with their parsed creation time, body word count and language
    columns (left join, duplicates multiply), with nulls zero-filled."""
    derived = posts.withColumns(
        {"created_at": try_parse_mdy("PostCreationDate"), "word_count": count_words("BodyMarkdown")}
    )
    return fill_null_constant(left_join(derived, languages.drop("row_idx"), "Tag1", "Language"))


def enriched_posts_for_tag(posts: DataFrame, languages: DataFrame, tag: str = "rust") -> DataFrame:
    """The enriched posts whose main tag is exactly ``tag``. The tag filter
    is pushed into the post scan, ahead of the join."""
    return enriched_posts(posts.filter(F.col("Tag1") == F.lit(tag)), languages)


# Jobs over a folder of tables -------------------------------------------------


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_posts(spark, root), prepare_languages(read_language_table(spark, root))


def status_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return status_profile(*_inputs(spark, root))


def profile_rules_compared_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_rules_compared(*_inputs(spark, root))


def status_profile_min_fill_job(spark: SparkSession, root: str) -> DataFrame:
    return status_profile_min_fill(*_inputs(spark, root))


def status_profile_matched_job(spark: SparkSession, root: str) -> DataFrame:
    return status_profile_matched(*_inputs(spark, root))


def status_profile_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return status_profile_lookup(*_inputs(spark, root))


def status_profile_native_names_job(spark: SparkSession, root: str) -> DataFrame:
    return native_names(status_profile_lookup(*_inputs(spark, root)))


def posts_language_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return posts_language_lookup(*_inputs(spark, root))


def status_profile_with_exports_job(spark: SparkSession, root: str) -> DataFrame:
    posts, languages = _inputs(spark, root)
    exported = accepted_posts(decode_exports(read_post_exports(spark, root))).select(*POSTS_COLUMNS)
    return status_profile_with_exports(posts, exported, languages)


def enriched_posts_for_tag_job(spark: SparkSession, root: str, tag: str = "rust") -> DataFrame:
    return enriched_posts_for_tag(*_inputs(spark, root), tag=tag)


# DuckDB SQL stating each status profile over the tables registered under
# their names (``posts``, ``language_table``).
_FLAG_LIST = ['"Imperative"', '"Object-oriented"', '"Functional"', '"Procedural"', '"Generic"', '"Reflective"', '"Event-driven"']

STATUS_PROFILE_SQL = "WITH " + PREPARED_LANGUAGES_CTE + """
SELECT coalesce(p.OpenStatus, '0') AS OpenStatus,
       avg(coalesce(p.ReputationAtPostCreation, 0)) AS ReputationAtPostCreation,
       avg(coalesce(p.OwnerUndeletedAnswerCountAtPostTime, 0)) AS OwnerUndeletedAnswerCountAtPostTime,
       """ + ",\n       ".join(f"avg(coalesce(l.{f}, 0))::DOUBLE AS {f}" for f in _FLAG_LIST) + """
FROM posts p LEFT JOIN lang l ON p.Tag1 = l."Language"
GROUP BY 1 ORDER BY 1"""

STATUS_PROFILE_MIN_FILL_SQL = "WITH " + PREPARED_LANGUAGES_CTE + """,
j AS (SELECT p.OpenStatus, p.ReputationAtPostCreation, p.OwnerUndeletedAnswerCountAtPostTime, """ + ", ".join(
    f"l.{f}" for f in _FLAG_LIST
) + """ FROM posts p LEFT JOIN lang l ON p.Tag1 = l."Language"),
m AS (SELECT min(ReputationAtPostCreation) AS r, min(OwnerUndeletedAnswerCountAtPostTime) AS a, """ + ", ".join(
    f"min({f}) AS m{i}" for i, f in enumerate(_FLAG_LIST)
) + """ FROM j)
SELECT OpenStatus,
       avg(coalesce(ReputationAtPostCreation, m.r)) AS ReputationAtPostCreation,
       avg(coalesce(OwnerUndeletedAnswerCountAtPostTime, m.a)) AS OwnerUndeletedAnswerCountAtPostTime,
       """ + ",\n       ".join(f"avg(coalesce({f}, m.m{i}))::DOUBLE AS {f}" for i, f in enumerate(_FLAG_LIST)) + """
FROM j CROSS JOIN m GROUP BY 1 ORDER BY 1 NULLS FIRST"""

STATUS_PROFILE_MATCHED_SQL = "WITH " + PREPARED_LANGUAGES_CTE + """
SELECT p.OpenStatus,
       avg(p.ReputationAtPostCreation) AS ReputationAtPostCreation,
       avg(p.OwnerUndeletedAnswerCountAtPostTime) AS OwnerUndeletedAnswerCountAtPostTime,
       """ + ",\n       ".join(f"avg(l.{f})::DOUBLE AS {f}" for f in _FLAG_LIST) + """
FROM posts p JOIN lang l ON p.Tag1 = l."Language"
GROUP BY 1 ORDER BY 1 NULLS FIRST"""

STATUS_PROFILE_LOOKUP_SQL = "WITH " + LAST_PER_NAME_CTE + """
SELECT p.OpenStatus,
       avg(p.ReputationAtPostCreation) AS ReputationAtPostCreation,
       avg(p.OwnerUndeletedAnswerCountAtPostTime) AS OwnerUndeletedAnswerCountAtPostTime,
       """ + ",\n       ".join(f"avg(coalesce(l.{f}, 0))::DOUBLE AS {f}" for f in _FLAG_LIST) + """
FROM posts p LEFT JOIN last_lang l ON p.Tag1 = l."Language"
WHERE p.ReputationAtPostCreation IS NOT NULL AND p.OwnerUndeletedAnswerCountAtPostTime IS NOT NULL
GROUP BY 1 ORDER BY 1 NULLS FIRST"""

STATUS_PROFILE_NATIVE_NAMES_SQL = """
SELECT OpenStatus AS status,
       ReputationAtPostCreation AS reputation_at_post_creation,
       OwnerUndeletedAnswerCountAtPostTime AS owner_undeleted_answer_count_at_post_time,
       "Imperative", "Object-oriented" AS "ObjectOriented", "Functional", "Procedural", "Generic", "Reflective",
       "Event-driven" AS "EventDriven"
FROM (""" + STATUS_PROFILE_LOOKUP_SQL + ")"

POSTS_LANGUAGE_LOOKUP_SQL = "WITH " + LAST_PER_NAME_CTE + """
SELECT p.*, l."Language", l.row_idx, """ + ", ".join(f"l.{f}" for f in _FLAG_LIST) + """
FROM posts p LEFT JOIN last_lang l ON p.Tag1 = l."Language"
"""
