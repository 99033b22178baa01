"""Each report equals the DuckDB statement that states it, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows

from postlens.plans import csv_exchange, languages, post_quality, post_reports, status_profiles
from postlens.sources.tables import read_posts

CASES = {
    "status_profile": (status_profiles.status_profile_job, status_profiles.STATUS_PROFILE_SQL),
    "status_profile_min_fill": (status_profiles.status_profile_min_fill_job, status_profiles.STATUS_PROFILE_MIN_FILL_SQL),
    "status_profile_matched": (status_profiles.status_profile_matched_job, status_profiles.STATUS_PROFILE_MATCHED_SQL),
    "status_profile_lookup": (status_profiles.status_profile_lookup_job, status_profiles.STATUS_PROFILE_LOOKUP_SQL),
    "status_profile_native_names": (
        status_profiles.status_profile_native_names_job,
        status_profiles.STATUS_PROFILE_NATIVE_NAMES_SQL,
    ),
    "prepare_languages": (languages.prepare_languages_job, languages.PREPARED_LANGUAGES_SQL),
    "languages_last_per_name": (languages.languages_last_per_name_job, languages.LANGUAGES_LAST_PER_NAME_SQL),
    "posts_language_lookup": (status_profiles.posts_language_lookup_job, status_profiles.POSTS_LANGUAGE_LOOKUP_SQL),
    "language_key_conflicts": (languages.language_key_conflicts_job, languages.LANGUAGE_KEY_CONFLICTS_SQL),
    "language_values_replaced": (languages.language_values_replaced_job, languages.LANGUAGE_VALUES_REPLACED_SQL),
    "post_dates_parsed": (post_reports.post_dates_parsed_job, post_reports.POST_DATES_PARSED_SQL),
    "owner_creation_dates_any_format": (
        post_reports.owner_creation_dates_any_format_job,
        post_reports.OWNER_CREATION_DATES_ANY_FORMAT_SQL,
    ),
    "body_word_counts": (post_reports.body_word_counts_job, post_reports.BODY_WORD_COUNTS_SQL),
    "body_crlf_normalized": (post_reports.body_crlf_normalized_job, post_reports.BODY_CRLF_NORMALIZED_SQL),
    "posts_per_hour_by_status": (post_reports.posts_per_hour_by_status_job, post_reports.POSTS_PER_HOUR_BY_STATUS_SQL),
    "monthly_tag_trend": (post_reports.monthly_tag_trend_job, post_reports.MONTHLY_TAG_TREND_SQL),
    "close_delay_by_status": (post_reports.close_delay_by_status_job, post_reports.CLOSE_DELAY_BY_STATUS_SQL),
    "close_rate_by_language": (post_reports.close_rate_by_language_job, post_reports.CLOSE_RATE_BY_LANGUAGE_SQL),
    "owner_activity": (post_reports.owner_activity_job, post_reports.OWNER_ACTIVITY_SQL),
    "tag_cooccurrence": (post_reports.tag_cooccurrence_job, post_reports.TAG_COOCCURRENCE_SQL),
    "unmatched_tags": (post_reports.unmatched_tags_job, post_reports.UNMATCHED_TAGS_SQL),
    "top_tags": (post_reports.top_tags_job, post_reports.TOP_TAGS_SQL),
    "word_count_by_tag": (post_reports.word_count_by_tag_job, post_reports.WORD_COUNT_BY_TAG_SQL),
    "title_term_frequency": (post_reports.title_term_frequency_job, post_reports.TITLE_TERM_FREQUENCY_SQL),
    "posts_per_paradigm": (post_reports.posts_per_paradigm_job, post_reports.POSTS_PER_PARADIGM_SQL),
    "owner_tenure_by_status": (post_reports.owner_tenure_by_status_job, post_reports.OWNER_TENURE_BY_STATUS_SQL),
    "tag_reputation_sum": (post_reports.tag_reputation_sum_job, post_reports.TAG_REPUTATION_SUM_SQL),
    "exact_duplicate_posts": (post_quality.exact_duplicate_posts_job, post_quality.EXACT_DUPLICATE_POSTS_SQL),
    "post_revision_conflicts": (post_quality.post_revision_conflicts_job, post_quality.POST_REVISION_CONFLICTS_SQL),
    "status_value_audit": (post_quality.status_value_audit_job, post_quality.STATUS_VALUE_AUDIT_SQL),
    "tag_spelling_variants": (post_quality.tag_spelling_variants_job, post_quality.TAG_SPELLING_VARIANTS_SQL),
    "post_date_violations": (post_quality.post_date_violations_job, post_quality.POST_DATE_VIOLATIONS_SQL),
    "late_posts": (post_quality.late_posts_job, post_quality.LATE_POSTS_SQL),
    "posts_zero_filled": (post_quality.posts_zero_filled_job, post_quality.POSTS_ZERO_FILLED_SQL),
    "posts_csv_roundtrip": (csv_exchange.posts_csv_roundtrip_job, csv_exchange.POSTS_CSV_ROUNDTRIP_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_posts_with_many_small_buckets(spark, data_dir, folder):
    """Tens of range buckets, so most prior maxima come from earlier buckets."""
    path = os.path.join(data_dir, folder)
    assert_same_rows(post_quality.late_posts(read_posts(spark, path), ids_per_bucket=50), path, post_quality.LATE_POSTS_SQL)
