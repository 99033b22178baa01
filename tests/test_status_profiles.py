"""A hand-built case on which the four status profiles all differ, plus
the plan properties the profiles rely on."""

from __future__ import annotations

import math

import pytest

from postlens.plans.languages import prepare_languages
from postlens.plans.status_profiles import (
    native_names,
    status_profile,
    status_profile_lookup,
    status_profile_matched,
    status_profile_min_fill,
    status_profile_with_exports_job,
)
from postlens.schema import POSTS_COLUMNS, POSTS_SCHEMA
from postlens.sources.exports import accepted_posts, decode_exports
from postlens.sources.tables import read_language_table, read_post_exports, read_posts

RAW_SCHEMA = (
    "row_idx long, language string, imperative string, object_oriented string, functional string, "
    "procedural string, generic string, reflective string, event_driven string, other_paradigms string, "
    "intended_use string, standardized string"
)


@pytest.fixture(scope="module")
def golden(spark):
    def post(pid, status, tag, rep):
        row = dict.fromkeys(POSTS_SCHEMA.fieldNames())
        row.update(PostId=pid, OpenStatus=status, Tag1=tag, ReputationAtPostCreation=float(rep),
                   OwnerUndeletedAnswerCountAtPostTime=1.0)
        return tuple(row[c] for c in POSTS_SCHEMA.fieldNames())

    posts = spark.createDataFrame(
        [post(1, "open", "rust", 10), post(2, "open", "c", 20), post(3, "open", "css", 60),
         post(4, "off topic", "rust", 5), post(5, "too localized", "git", 7)],
        POSTS_SCHEMA,
    )
    raw = spark.createDataFrame(
        [(0, "Rust", "Yes", None, "Yes", None, None, None, None, None, None, None),
         (1, "C", "Yes", None, "Yes", None, None, None, None, None, None, None),
         (2, "c", "Yes", None, "No", None, None, None, None, None, None, None),
         (3, "Haskell", "No", None, "Yes", None, None, None, None, None, None, None)],
        RAW_SCHEMA,
    )
    return posts, prepare_languages(raw)


def _by_status(df):
    return {r["OpenStatus"]: (r["ReputationAtPostCreation"], r["Imperative"], r["Functional"]) for r in df.collect()}


def _close(got, want):
    assert set(got) == set(want)
    for k in want:
        assert all(math.isclose(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


def test_left_join_zero_fill(golden):
    _close(_by_status(status_profile(*golden)),
           {"off topic": (5, 1, 1), "open": (27.5, 0.75, 0.5), "too localized": (7, 0, 0)})


def test_left_join_min_fill(golden):
    _close(_by_status(status_profile_min_fill(*golden)),
           {"off topic": (5, 1, 1), "open": (27.5, 1, 0.5), "too localized": (7, 1, 0)})


def test_inner_join(golden):
    _close(_by_status(status_profile_matched(*golden)), {"off topic": (5, 1, 1), "open": (50 / 3, 1, 2 / 3)})


def test_lookup_last_wins(golden):
    _close(_by_status(status_profile_lookup(*golden)),
           {"off topic": (5, 1, 1), "open": (30, 2 / 3, 1 / 3), "too localized": (7, 0, 0)})


def test_native_names(golden):
    cols = native_names(status_profile_lookup(*golden)).columns
    assert cols[:3] == ["status", "reputation_at_post_creation", "owner_undeleted_answer_count_at_post_time"]
    assert "ObjectOriented" in cols and "EventDriven" in cols


def test_no_posts_gives_no_rows_full_schema(golden, spark):
    posts, languages = golden
    empty = posts.limit(0)
    for job in (status_profile, status_profile_min_fill, status_profile_matched, status_profile_lookup):
        out = job(empty, languages)
        assert out.count() == 0 and len(out.columns) == 10


def test_profiles_agree_when_keys_unique_and_all_match(golden, spark):
    posts, languages = golden
    matched = posts.filter("Tag1 IN ('rust')")
    a, b = _by_status(status_profile(matched, languages)), _by_status(status_profile_lookup(matched, languages))
    _close(a, b)
    _close(a, _by_status(status_profile_matched(matched, languages)))


def test_profile_plan_broadcasts_and_skips_bodies(spark, data_dir):
    from postlens.plans.status_profiles import status_profile_job

    plan = status_profile_job(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BodyMarkdown" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_from_merged_summaries_equals_direct_profile(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    posts = read_posts(spark, root)
    exported = accepted_posts(decode_exports(read_post_exports(spark, root))).select(*POSTS_COLUMNS)
    languages = prepare_languages(read_language_table(spark, root))
    direct = status_profile_lookup(posts.unionByName(exported), languages).collect()
    merged = status_profile_with_exports_job(spark, root).collect()
    assert [r.OpenStatus for r in merged] == [r.OpenStatus for r in direct]
    for m, d in zip(merged, direct):
        for a, b in zip(m[1:], d[1:]):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
