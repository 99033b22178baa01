"""Author history, sessions and retention against plain SQL, and sessions
of posts that arrive in any order."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows, normalized

from postlens.operators.scans import totals_before
from postlens.plans import author_activity as activity
from postlens.schema import POSTS_COLUMNS, POSTS_SCHEMA
from postlens.sources.tables import read_posts
from postlens.streaming.author_sessions import add_posts, read_sessions, stream_author_sessions

REPORTS = {
    "history": (activity.author_history_at_posting_job, activity.AUTHOR_HISTORY_AT_POSTING_SQL),
    "sessions": (activity.author_sessions_job, activity.AUTHOR_SESSIONS_SQL),
    "retention": (activity.author_retention_job, activity.AUTHOR_RETENTION_SQL),
}


def posts_of(spark, rows):
    """Posts with only an id, an author, a creation and a closing time."""
    names = ["PostId", "OwnerUserId", "PostCreationDate", "PostClosedDate"]
    full = [tuple(dict(zip(names, r, strict=True)).get(c) for c in POSTS_COLUMNS) for r in rows]
    return spark.createDataFrame(full, POSTS_SCHEMA)


# Made up for these tests: one second shared by two posts, a closing before
# its post was written, one in the very second of a later post, revisions,
# copies, and gaps of exactly a day and of a second less.
ROWS = [
    (1, 7, "01/01/2010 00:00:00", None),
    (2, 7, "01/01/2010 10:00:00", "12/31/2009 00:00:00"),
    (3, 7, "01/01/2010 10:00:00", "01/02/2010 10:00:00"),
    (4, 7, "01/02/2010 10:00:00", None),
    (4, 7, "1/2/2010 10:0:0", None),
    (4, 7, "01/02/2010 10:00:00", "01/05/2010 00:00:00"),
    (5, 7, "01/03/2010 09:59:59", None),
    (5, 8, "01/03/2010 09:59:59", None),
    (6, 8, "02/30/2010 00:00:00", None),
    (7, None, "01/03/2010 00:00:00", None),
    (8, 8, None, None),
    (9, 8, "02/01/2011 00:00:00", None),
]


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "made"])
def test_report_matches_reference_sql(spark, data_dir, tmp_out, name, folder):
    job, sql = REPORTS[name]
    root = tmp_out if folder == "made" else os.path.join(data_dir, folder)
    if folder == "made":
        posts_of(spark, ROWS).toPandas().to_parquet(f"{root}/posts.parquet")
    assert_same_rows(job(spark, root), root, sql)


def test_later_posts_leave_earlier_history_unchanged(spark, data_dir):
    posts = read_posts(spark, f"{data_dir}/sf0.001")
    cut = "created_at < timestamp_ntz'2010-06-01 00:00:00'"
    before = activity.author_history_at_posting(posts).filter(cut)
    parsed = activity.try_parse_mdy("PostCreationDate")
    early = posts.withColumn("created_at", parsed).filter(cut).drop("created_at")
    # Closing times of these posts may still lie after the cut.
    assert normalized(map(tuple, before.collect())) == normalized(map(tuple, activity.author_history_at_posting(early).collect()))


def test_sessions_read_and_parse_the_posts_once(spark, data_dir):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Without adaptive execution, a plan shows which exchanges it reuses before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = activity.author_sessions_job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan parquet") == 1


def test_one_post_in_a_session_at_several_times_counts_once(spark):
    # Made up: post 1 was stored with three creation times, the last one two days later.
    rows = [(1, 7, "01/01/2010 23:00:00", None), (1, 7, "01/02/2010 01:00:00", None), (2, 7, "01/02/2010 01:00:00", None), (1, 7, "01/04/2010 01:00:00", None)]
    found = activity.author_sessions(posts_of(spark, rows + rows)).orderBy("session_start").collect()
    assert [(str(r.session_start), str(r.session_end), r.posts) for r in found] == [
        ("2010-01-01 23:00:00", "2010-01-02 01:00:00", 2),
        ("2010-01-04 01:00:00", "2010-01-04 01:00:00", 1),
    ]


def test_totals_before_carry_over_buckets_and_skip_null_keys(spark):
    rows = [("a", 1, 1, 5), ("a", 1, 2, None), ("a", 3, 7, 2), ("a", 4, 9, 1), ("b", 2, 3, 4), (None, 1, 1, 9), ("a", None, 0, 9)]
    df = spark.createDataFrame(rows, "k string, bucket int, at int, v int")
    found = totals_before(df, ["k"], "bucket", "at", sums=["v"], maxima=["at"]).orderBy("k", "at").collect()
    assert [tuple(r) for r in found] == [
        ("a", 1, 1, 5, None, None), ("a", 1, 2, None, 5, 1), ("a", 3, 7, 2, 5, 2), ("a", 4, 9, 1, 7, 7), ("b", 2, 3, 4, None, None),
    ]


def test_sessions_do_not_depend_on_the_order_of_arrival(spark, tmp_out):
    posts = posts_of(spark, ROWS)
    expected = normalized(map(tuple, activity.author_sessions(posts).collect()))
    for k, order in enumerate([range(len(ROWS)), reversed(range(len(ROWS))), [5, 0, 9, 6, 11, 1, 3, 2, 4, 8, 10, 7]]):
        base = f"{tmp_out}/{k}"
        for batch, i in enumerate(order):
            if batch % 2 == 0:
                rows = []
            rows.append(ROWS[i])
            if batch % 2:
                add_posts(spark, posts_of(spark, rows), base, batch)
        # A batch that is repeated after a failure changes nothing.
        add_posts(spark, posts_of(spark, rows), base, batch)
        assert normalized(map(tuple, read_sessions(spark, base).collect())) == expected


def test_streamed_sessions_equal_those_in_batch(spark, data_dir, tmp_out):
    posts = read_posts(spark, f"{data_dir}/sf0.001")
    posts.repartition(3).write.parquet(f"{tmp_out}/source")
    found = stream_author_sessions(spark, f"{tmp_out}/source", f"{tmp_out}/t", f"{tmp_out}/c", max_files_per_trigger=1)
    assert normalized(map(tuple, found.collect())) == normalized(map(tuple, activity.author_sessions(posts).collect()))
