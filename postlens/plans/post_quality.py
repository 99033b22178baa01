"""Data-quality audits of the post dump: copies, revisions, raw status and
tag spellings, date violations, late posts, and the reduction to one
current row per post.

Finding copies and revisions would naively group whole rows (bodies of
tens of kilobytes) by every column. Here a first pass groups only a
null-aware 64-bit row hash, which is eight bytes per row in the shuffle;
the exact comparison of whole rows then runs on the few candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import dates
from postlens.functions.dates import try_parse_mdy
from postlens.functions.text import canonical
from postlens.operators.cleaning import fill_null_constant
from postlens.operators.partitioning import spread
from postlens.operators.scans import exclusive_prefix_max
from postlens.plans.sql_text import hours_between, mdy
from postlens.schema import KNOWN_STATUSES, POSTS_COLUMNS, POSTS_SCHEMA, TAG_COLUMNS
from postlens.sources.tables import read_posts


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 digest (32 bytes) of a row's values: the JSON encoding of the
    columns as a struct, which quotes text, names every non-null field and
    so never confuses a null with a value or shifts text across columns.
    Floating zeros are normalised (-0.0 as 0.0), as grouping does."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [
        (F.col(c) + F.lit(0.0)).alias(c) if isinstance(types[c], (T.DoubleType, T.FloatType)) else F.col(c)
        for c in columns
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*parts)), 256))


def exact_duplicate_posts(posts: DataFrame) -> DataFrame:
    """Rows occurring at least twice with all fifteen columns equal (null
    equals null): the row's PostId and its number of copies.

    Rows are grouped by their SHA-256 digest, so the shuffle carries 40
    bytes per row (partially counted on every task) instead of whole rows
    with their bodies."""
    rows = spread(posts.select(*POSTS_COLUMNS), "PostId").select("PostId", row_digest(posts, POSTS_COLUMNS).alias("__d"))
    return (
        rows.groupBy("__d", "PostId")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("PostId", "copies")
    )


def _distinct_text_count(c: str) -> Column:
    """Distinct values of a column with null counted as one more value."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def post_revision_conflicts(posts: DataFrame) -> DataFrame:
    """PostIds carrying two or more distinct versions of the row, with their
    statuses and whether body or status disagree.

    Each row is reduced to its digest, its body's digest and its status
    before the shuffle, so whole rows and bodies never move; exact copies
    collapse in the distinct, partially on every task."""
    versions = (
        spread(posts.select(*POSTS_COLUMNS), "PostId")
        .select(
            "PostId",
            row_digest(posts, POSTS_COLUMNS).alias("__d"),
            F.unhex(F.sha2("BodyMarkdown", 256)).alias("__body"),
            "OpenStatus",
        )
        .distinct()
    )
    return (
        versions.groupBy("PostId")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("OpenStatus")).alias("statuses"),
            (_distinct_text_count("__body") > 1).alias("body_differs"),
            (_distinct_text_count("OpenStatus") > 1).alias("status_differs"),
        )
        .filter(F.col("versions") >= 2)
    )


def status_value_audit(posts: DataFrame) -> DataFrame:
    """Counts of every raw status value, its canonical form, and whether it is
    a known status already written canonically."""
    counts = posts.groupBy("OpenStatus").agg(F.count(F.lit(1)).alias("posts"))
    canon = canonical("OpenStatus")
    known = F.coalesce(canon.isin(*KNOWN_STATUSES), F.lit(False))
    return counts.select(
        "OpenStatus",
        "posts",
        canon.alias("canonical"),
        known.alias("known"),
        (known & F.coalesce(F.col("OpenStatus") == canon, F.lit(False))).alias("exact"),
    )


def tag_spelling_variants(posts: DataFrame) -> DataFrame:
    """Tags written in more than one raw way, grouped by trimmed lower case.
    Spellings are counted first, so each canonical group collects only its
    distinct spellings."""
    tags = posts.select(F.explode(F.array(*[F.col(t) for t in TAG_COLUMNS])).alias("tag")).filter(
        F.col("tag").isNotNull() & (F.col("tag") != F.lit(""))
    )
    spelled = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return (
        spelled.groupBy(canonical("tag").alias("canonical"))
        .agg(F.array_sort(F.collect_list("tag")).alias("spellings"), F.sum("n").alias("uses"))
        .filter(F.size("spellings") >= 2)
    )


def post_date_violations(posts: DataFrame, strict: bool = False) -> DataFrame:
    """Rows whose creation date text is present but does not parse. With
    ``strict`` any action on the result, a count included, fails when a
    violation exists."""
    text = F.col("PostCreationDate")
    bad = text.isNotNull() & try_parse_mdy(text).isNull()
    if strict:
        # Part of the filter, so that no later projection can leave it out.
        bad = F.when(bad, F.raise_error(F.concat(F.lit("invalid post creation date: "), text)).cast("boolean")).otherwise(False)
    return posts.select("PostId", "PostCreationDate").filter(bad)


def late_posts(posts: DataFrame, ids_per_bucket: int = 1_000_000) -> DataFrame:
    """Rows created more than 24 hours before the latest creation time of any
    row with a smaller PostId.

    The prefix maximum is computed on one row per PostId (an aggregate that
    tolerates hot ids), range-bucketed so no task sees more than about
    ``ids_per_bucket`` ids: the bucket count grows with the number of ids,
    and is at least the default parallelism. Rows then join back on PostId,
    where adaptive execution splits hot ids.
    """
    rows = posts.select("PostId", try_parse_mdy("PostCreationDate").alias("created_at")).filter(
        F.col("created_at").isNotNull()
    )
    # Stored once: the id count, the bucket bounds and the prefix pass read it.
    per_id = rows.groupBy("PostId").agg(F.max("created_at").alias("id_max")).checkpoint(eager=True)
    ids = per_id.count()
    buckets = max(per_id.sparkSession.sparkContext.defaultParallelism, -(-ids // ids_per_bucket))
    prior = exclusive_prefix_max(per_id, "PostId", "id_max", "prior_max", buckets).select("PostId", "prior_max")
    joined = rows.join(prior, "PostId", "inner").filter(F.col("prior_max").isNotNull())
    lag = dates.hours_between(F.col("prior_max"), F.col("created_at"))
    return joined.select("PostId", "created_at", "prior_max", lag.alias("lag_hours")).filter(
        F.col("lag_hours") > 24.0
    )


def post_latest_revision(posts_with_order: DataFrame, order: str = "__order") -> DataFrame:
    """One row per PostId: the version stored last (greatest ``order``).

    ``max_by`` is a two-phase aggregate, so a PostId with very many rows is
    reduced on every map task before the shuffle.
    """
    latest = posts_with_order.groupBy("PostId").agg(
        F.max_by(F.struct(*[F.col(c) for c in POSTS_COLUMNS if c != "PostId"]), F.col(order)).alias("r"),
    )
    return latest.select("PostId", *[F.col("r").getField(c).alias(c) for c in POSTS_COLUMNS if c != "PostId"])


def with_storage_order(posts: DataFrame) -> DataFrame:
    """Add the row's storage position (file name, row number within the
    Parquet file) as a sortable struct; stable under any partitioning."""
    return posts.withColumn("__order", F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index")))


def posts_zero_filled(posts: DataFrame) -> DataFrame:
    return fill_null_constant(posts.select(*POSTS_COLUMNS))


# Jobs over a folder of tables -------------------------------------------------


def exact_duplicate_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_duplicate_posts(read_posts(spark, root))


def post_revision_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return post_revision_conflicts(read_posts(spark, root))


def status_value_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return status_value_audit(read_posts(spark, root))


def tag_spelling_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_spelling_variants(read_posts(spark, root))


def post_date_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return post_date_violations(read_posts(spark, root))


def late_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return late_posts(read_posts(spark, root))


def post_latest_revision_job(spark: SparkSession, root: str) -> DataFrame:
    return post_latest_revision(with_storage_order(read_posts(spark, root)))


def posts_zero_filled_job(spark: SparkSession, root: str) -> DataFrame:
    return posts_zero_filled(read_posts(spark, root))


# DuckDB SQL stating each audit over the table registered as ``posts``.
_ALL = ", ".join(POSTS_COLUMNS)

EXACT_DUPLICATE_POSTS_SQL = f"SELECT PostId, count(*) AS copies FROM posts GROUP BY {_ALL} HAVING count(*) >= 2"

POST_REVISION_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM posts)
SELECT PostId, count(*) AS versions,
       coalesce(list_sort(list(DISTINCT OpenStatus) FILTER (WHERE OpenStatus IS NOT NULL)), []) AS statuses,
       count(DISTINCT BodyMarkdown) + max(CASE WHEN BodyMarkdown IS NULL THEN 1 ELSE 0 END) > 1 AS body_differs,
       count(DISTINCT OpenStatus) + max(CASE WHEN OpenStatus IS NULL THEN 1 ELSE 0 END) > 1 AS status_differs
FROM d GROUP BY PostId HAVING count(*) >= 2"""

STATUS_VALUE_AUDIT_SQL = """
WITH c AS (SELECT OpenStatus, count(*) AS posts FROM posts GROUP BY 1)
SELECT OpenStatus, posts, lower(trim(OpenStatus)) AS canonical,
       coalesce(lower(trim(OpenStatus)) IN ('open', 'not a real question', 'off topic', 'not constructive',
                                             'too localized'), false) AS known,
       coalesce(lower(trim(OpenStatus)) IN ('open', 'not a real question', 'off topic', 'not constructive',
                                             'too localized') AND OpenStatus = lower(trim(OpenStatus)), false) AS exact
FROM c"""

TAG_SPELLING_VARIANTS_SQL = """
WITH t AS (SELECT unnest([Tag1, Tag2, Tag3, Tag4, Tag5]) AS tag FROM posts),
v AS (SELECT tag FROM t WHERE tag IS NOT NULL AND tag <> '')
SELECT lower(trim(tag)) AS canonical, list_sort(list(DISTINCT tag)) AS spellings, count(*) AS uses
FROM v GROUP BY 1 HAVING count(DISTINCT tag) >= 2"""

POST_DATE_VIOLATIONS_SQL = f"""
SELECT PostId, PostCreationDate FROM posts
WHERE PostCreationDate IS NOT NULL AND {mdy('PostCreationDate')} IS NULL"""

LATE_POSTS_SQL = f"""
WITH r AS (SELECT PostId, {mdy('PostCreationDate')} AS created_at FROM posts),
m AS (SELECT PostId, max(created_at) AS id_max FROM r WHERE created_at IS NOT NULL GROUP BY 1),
p AS (SELECT PostId, max(id_max) OVER (ORDER BY PostId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM m),
j AS (SELECT r.PostId, r.created_at, p.prior_max, {hours_between('p.prior_max', 'r.created_at')} AS lag_hours
      FROM r JOIN p USING (PostId) WHERE r.created_at IS NOT NULL AND p.prior_max IS NOT NULL)
SELECT * FROM j WHERE lag_hours > 24.0"""

POSTS_ZERO_FILLED_SQL = "SELECT " + ", ".join(
    (
        f"coalesce({f.name}, 0)::BIGINT AS {f.name}"
        if f.dataType.typeName() == "long"
        else f"coalesce(CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END, 0.0) AS {f.name}"
        if f.dataType.typeName() == "double"
        else f"coalesce({f.name}, '0') AS {f.name}"
    )
    for f in POSTS_SCHEMA.fields
) + " FROM posts"
