"""Language support at posting against looking through all entries."""

from __future__ import annotations

import pytest
from compare import normalized

from postlens.functions.dates import try_parse_mdy
from postlens.plans.language_support import language_entries, language_support_at_posting
from postlens.schema import FLAGS, POSTS_COLUMNS, POSTS_SCHEMA
from postlens.sources.tables import read_language_pages, read_posts


def look_through(posts, entries):
    by_language = {}
    for e in entries:
        by_language.setdefault(e.language, []).append((e.known_at, e.page_id, e.row_idx, *[e[f] for f in FLAGS]))
    out = []
    for p in posts:
        known = max((e for e in by_language.get(p.Tag1, []) if e[0] < p.created_at), default=None)
        out.append((p.PostId, p.Tag1, p.created_at, *([known[1], known[0], *known[3:]] if known else [None] * 9)))
    return out


def check(posts, entries):
    dated = posts.select("PostId", "Tag1", try_parse_mdy("PostCreationDate").alias("created_at")).filter("created_at IS NOT NULL")
    found = [tuple(r) for r in language_support_at_posting(posts, entries).collect()]
    assert normalized(found) == normalized(look_through(dated.collect(), entries.collect()))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_looking_through_all_entries(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = check(read_posts(spark, root), language_entries(read_language_pages(spark, root)))
    assert any(r[3] is not None for r in found)


def test_same_second_and_repeated_languages(spark):
    # Made-up posts and entries: one fetched in the very second of a post,
    # and a page that lists a language twice.
    rows = [(1, "rust", "1/2/2010 0:0:0"), (2, "rust", "1/2/2010 0:0:1"), (3, None, "1/2/2010 0:0:1"), (4, "rust", "x"), (5, "go", "1/9/2010 0:0:0")]
    full = [tuple({"PostId": i, "Tag1": t, "PostCreationDate": d}.get(c) for c in POSTS_COLUMNS) for i, t, d in rows]
    flags = ", ".join(f"{k % 2} AS `{f}`" for k, f in enumerate(FLAGS))
    other = ", ".join(f"1 AS `{f}`" for f in FLAGS)
    entries = spark.sql(
        f"SELECT 'rust' AS language, timestamp_ntz'2010-01-02 00:00:00' AS known_at, 7L AS page_id, 1 AS row_idx, {flags} "
        f"UNION ALL SELECT 'rust', timestamp_ntz'2010-01-02 00:00:00', 7L, 2, {other}"
    )
    found = {r[0]: r[3:] for r in check(spark.createDataFrame(full, POSTS_SCHEMA), entries)}
    assert found[1][0] is None and found[2][0] == 7 and set(found[2][2:]) == {1} and 4 not in found
