"""Physical-plan properties: pruned scans, pushed filters, no Python
evaluation where built-in expressions suffice, partial aggregation."""

from __future__ import annotations

import pytest

from postlens.plans import post_quality, post_reports, status_profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_schema(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        post_reports.top_tags_job,
        post_reports.tag_reputation_sum_job,
        post_reports.close_delay_by_status_job,
        post_reports.owner_activity_job,
        post_reports.tag_cooccurrence_job,
        status_profiles.status_profile_lookup_job,
    ],
)
def test_reports_never_read_bodies(spark, data_dir, job):
    plan = _scan_schema(job(spark, f"{data_dir}/sf0.01"))
    assert "BodyMarkdown" not in plan


@pytest.mark.parametrize(
    "job",
    [
        post_reports.posts_per_hour_by_status_job,
        post_reports.word_count_by_tag_job,
        post_reports.title_term_frequency_job,
        post_quality.late_posts_job,
        post_quality.exact_duplicate_posts_job,
        post_quality.post_revision_conflicts_job,
        status_profiles.status_profile_job,
    ],
)
def test_no_python_evaluation(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_tag_filter_reaches_scan(spark, data_dir):
    plan = _scan_schema(status_profiles.enriched_posts_for_tag_job(spark, f"{data_dir}/sf0.01"))
    assert "EqualTo(Tag1,rust)" in plan


def test_aggregates_are_partial(spark, data_dir):
    plan = _plan(post_reports.word_count_by_tag_job(spark, f"{data_dir}/sf0.01"))
    assert "partial_" in plan
