"""Clean posts, tag rules and trends, and the factors of closing, each
against plain SQL or an exhaustive version."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest
from compare import assert_same_rows, normalized
from pyspark.sql import functions as F

from postlens.plans import clean_posts, close_odds, status_profiles, tag_rules, tag_trends
from postlens.schema import FLAGS, POSTS_COLUMNS, POSTS_SCHEMA
from postlens.sources.tables import read_posts
from postlens.sources.versions import current_table, replace_table

REPORTS = {
    "clean_posts": (clean_posts.clean_posts_table_job, clean_posts.CLEAN_POSTS_SQL),
    "tag_rules": (tag_rules.tag_association_rules_job, tag_rules.TAG_ASSOCIATION_RULES_SQL),
    "time_to_close": (tag_trends.time_to_close_by_tag_job, tag_trends.TIME_TO_CLOSE_BY_TAG_SQL),
}


def posts_of(spark, rows):
    """Posts with only the given columns."""
    return spark.createDataFrame([tuple(r.get(c) for c in POSTS_COLUMNS) for r in rows], POSTS_SCHEMA)


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_dir, name, folder):
    job, sql = REPORTS[name]
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), root, sql)


def test_a_new_version_replaces_the_table(spark, data_dir, tmp_out):
    posts = read_posts(spark, f"{data_dir}/sf0.001")
    first = clean_posts.clean_posts_table(posts, f"{tmp_out}/t")
    again = clean_posts.clean_posts_table(posts, f"{tmp_out}/t")
    assert first.count() == again.count() == current_table(spark, f"{tmp_out}/t").count()
    # A run that fails while it writes leaves the table as it was.
    broken = clean_posts.clean_posts(posts).withColumn("Title", F.when(F.col("PostId") % 5 == 0, F.raise_error(F.lit("lost"))))
    with pytest.raises(Exception, match="lost"):
        replace_table(broken, f"{tmp_out}/t", "month")
    assert current_table(spark, f"{tmp_out}/t").count() == first.count()
    clean_posts.clean_posts_table(posts.filter("PostId % 2 = 0"), f"{tmp_out}/t")
    kept = current_table(spark, f"{tmp_out}/t")
    assert kept.filter("PostId % 2 = 1").count() == 0 and kept.count() == first.filter("PostId % 2 = 0").count()


def test_rules_at_their_limits(spark):
    # Made-up tags: 1 of 10 posts holds both a and b, and 5 hold a.
    rows = [{"PostId": i, "Tag1": "a"} for i in range(4)] + [{"PostId": 4, "Tag1": "b", "Tag3": "a", "Tag4": "b", "Tag5": ""}]
    posts = posts_of(spark, rows + [{"PostId": i} for i in range(5, 10)])
    found = {(tuple(r.antecedent), r.consequent): (r.posts, r.support, r.confidence, r.lift)
             for r in tag_rules.tag_association_rules(posts, "0.1", "0.2").collect()}
    assert found == {(("a",), "b"): (1, 0.1, 0.2, 2.0), (("b",), "a"): (1, 0.1, 1.0, 2.0)}
    assert tag_rules.tag_association_rules(posts, "0.1", "0.2000001").count() == 1
    assert tag_rules.tag_association_rules(posts, "0.1000001", "0.2").count() == 0


def cost_of(p, a):
    return p * math.log(a / p) if p else 0.0


@pytest.mark.parametrize("seed", range(10))
def test_stretches_equal_an_exhaustive_search(seed):
    draw = np.random.default_rng(seed)
    totals = draw.integers(1, 400, 9)
    counts = np.stack([draw.binomial(totals, np.where(np.arange(9) < k, 0.05, 0.4)) for k in range(10)])
    for row, starts in zip(counts, tag_trends.best_stretches(counts, totals, 5.0), strict=True):
        def total(cuts):
            ends = [0, *cuts, 9]
            return 5.0 * len(cuts) + sum(cost_of(row[a:b].sum(), totals[a:b].sum()) for a, b in itertools.pairwise(ends))
        every = [c for n in range(9) for c in itertools.combinations(range(1, 9), n)]
        assert starts[0] == 0 and math.isclose(total(starts[1:]), min(map(total, every)), rel_tol=1e-9)


def test_stretches_cover_every_month_once(spark, data_dir):
    posts = read_posts(spark, f"{data_dir}/sf0.01")
    trend = tag_trends.monthly_tag_trend(posts).collect()
    months = sorted({r.month for r in trend})
    per_tag = {}
    for r in tag_trends.tag_trend_breaks(posts).collect():
        per_tag.setdefault(r.Tag1, []).append((r.from_month, r.to_month, r.posts))
    assert set(per_tag) == {r.Tag1 for r in trend if r.Tag1 is not None}
    for tag, stretches in per_tag.items():
        covered = [m for a, b, _ in sorted(stretches) for m in months[months.index(a) : months.index(b) + 1]]
        assert covered == months
        assert sum(p for *_, p in stretches) == sum(r.posts for r in trend if r.Tag1 == tag)


def test_a_planted_break_is_found(spark):
    # Made-up months: "new" holds no posts in the first three and half of them later.
    rows = [{"PostId": 100 * m + i, "PostCreationDate": f"{m}/1/2010 0:0:0", "Tag1": "new" if m > 3 and i % 2 else "old"}
            for m in range(1, 7) for i in range(40)]
    found = {(r.Tag1, r.from_month.month, r.to_month.month, r.posts, r.share) for r in tag_trends.tag_trend_breaks(posts_of(spark, rows)).collect()}
    assert found == {("new", 1, 3, 0, 0.0), ("new", 4, 6, 60, 0.5), ("old", 1, 3, 120, 1.0), ("old", 4, 6, 60, 0.5)}


def plain_fit(x, y, penalty):
    """Newton's method on the whole matrix."""
    x = np.column_stack([np.ones(len(x)), x])
    b, ridge = np.zeros(x.shape[1]), np.append(0.0, np.full(x.shape[1] - 1, 2 * penalty))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + np.diag(ridge), x.T @ (p - y) / len(x) + ridge * b)
    return b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_odds_equal_a_plain_fit(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    posts = read_posts(spark, root)
    languages = status_profiles.prepare_languages(status_profiles.read_language_table(spark, root))
    table = close_odds.close_factors(posts, languages).toPandas()
    x = table.drop(columns="closed").to_numpy()
    dev = x.std(axis=0)
    x = np.where(dev > 0, (x - x.mean(axis=0)) / np.where(dev > 0, dev, 1), 0.0)
    expected = np.exp(plain_fit(x, table["closed"].to_numpy(), 0.005))
    found = {r.factor: r.odds_ratio for r in close_odds.close_odds_factors(posts, languages).collect()}
    assert list(found) == ["baseline", "reputation", "answers", "words", *FLAGS]
    np.testing.assert_allclose(list(found.values()), expected, rtol=1e-6)


def test_odds_of_clear_and_of_constant_factors(spark):
    # Made-up posts: those with a high reputation are never closed.
    rows = [{"PostId": i, "BodyMarkdown": "a b", "ReputationAtPostCreation": float(1000 * (i % 2)), "OpenStatus": " Open" if i % 2 else "off topic",
             "OwnerUndeletedAnswerCountAtPostTime": 3.0} for i in range(50)]
    languages = status_profiles.prepare_languages(
        spark.createDataFrame([], ", ".join(f"{c} {'long' if c == 'row_idx' else 'string'}" for c in ["row_idx", *close_odds_columns()]))
    )
    found = {r.factor: r.odds_ratio for r in close_odds.close_odds_factors(posts_of(spark, rows), languages).collect()}
    assert found["reputation"] < 0.2
    assert all(math.isclose(found[f], 1.0) for f in ("answers", "words", *FLAGS)) and math.isclose(found["baseline"], 1.0)
    assert close_odds.close_odds_factors(posts_of(spark, rows[::2]), languages).count() == 0


def close_odds_columns():
    from postlens.schema import LANGUAGE_RAW_TO_PREPARED

    return list(LANGUAGE_RAW_TO_PREPARED)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compared_profiles_are_the_four_profiles(spark, data_dir, folder):
    posts, languages = status_profiles._inputs(spark, f"{data_dir}/{folder}")
    rows = {(r.OpenStatus, r.measure): r for r in status_profiles.profile_rules_compared(posts, languages).collect()}
    for rule in ("zero_fill", "min_fill", "matched", "lookup"):
        name = "status_profile" if rule == "zero_fill" else f"status_profile_{rule}"
        profile = getattr(status_profiles, name)(posts, languages).collect()
        expected = [(r.OpenStatus, m, r[m]) for r in profile for m in status_profiles.MEASURES]
        found = [(s, m, getattr(r, rule)) for (s, m), r in rows.items() if s in {p.OpenStatus for p in profile}]
        assert normalized(found) == normalized(expected)
    for r in rows.values():
        four = [r.zero_fill, r.min_fill, r.matched, r.lookup]
        assert r.agree == (None not in four and max(four) - min(four) <= 1e-6 * max(map(abs, four)))
