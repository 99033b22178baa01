"""What shifts a post's odds of being closed: author standing, body length
and the paradigms of its language, each with the others held equal.

A logistic regression with a small penalty, fitted by Newton steps. A step
is one aggregate over the scaled factors: its gradient and curvature, some
eighty sums in all, are everything that reaches the Spark driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import canonical, count_words
from postlens.plans.languages import prepare_languages
from postlens.plans.status_profiles import posts_language_lookup
from postlens.schema import AUTHOR_MEASURES, FLAGS, KNOWN_STATUSES
from postlens.session import stored_table
from postlens.sources.tables import read_language_table, read_posts

PENALTY = 0.005
BASELINE = "baseline"
FACTORS = ["reputation", "answers", "words", *FLAGS]
# A step that gains less than this per row is the last one.
LEAST_GAIN = 1e-15


def close_factors(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """``closed`` (0 or 1) and the ten factors, as f0 to f9, of every post
    with a known status, a body and both author measures."""
    finite = [F.col(m).isNotNull() & ~F.isnan(m) & (F.abs(m) < float("inf")) for m in AUTHOR_MEASURES]
    status = canonical("OpenStatus")
    usable = posts.filter(status.isin(*KNOWN_STATUSES) & F.col("BodyMarkdown").isNotNull() & finite[0] & finite[1])
    narrow = usable.select(
        "Tag1", *AUTHOR_MEASURES, count_words("BodyMarkdown").cast("double").alias("words"),
        (status != "open").cast("double").alias("closed"),
    )
    amounts = [F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in (*AUTHOR_MEASURES, "words")]
    flags = [F.coalesce(F.col(f"`{f}`"), F.lit(0)).cast("double") for f in FLAGS]
    looked_up = posts_language_lookup(narrow, languages)
    return looked_up.select("closed", *[c.alias(f"f{i}") for i, c in enumerate(amounts + flags)])


def scaled(factors: DataFrame, names: list[str]) -> DataFrame:
    """Each named column with mean 0 and population deviation 1; a constant
    column becomes 0."""
    sizes = [f(c).alias(f"{n}_{c}") for c in names for n, f in (("min", F.min), ("max", F.max), ("avg", F.avg), ("dev", F.stddev_pop))]
    found = factors.agg(*sizes).first()
    columns = {}
    for c in names:
        varies = found[f"min_{c}"] is not None and found[f"min_{c}"] < found[f"max_{c}"]
        columns[c] = (F.col(c) - found[f"avg_{c}"]) / found[f"dev_{c}"] if varies else F.lit(0.0)
    return factors.withColumns(columns)


def fit_log_odds(rows: DataFrame, outcome: str, names: list[str], penalty: float = PENALTY) -> np.ndarray | None:
    """Intercept and coefficients that minimise the mean negative log
    likelihood plus ``penalty`` times the coefficients' squares; null unless
    both outcomes occur."""
    size = len(names) + 1
    factors: list[Column] = [F.lit(1.0), *map(F.col, names)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(outcome).alias("ones")).first()
    n, ones = counts["n"], counts["ones"] or 0
    if not 0 < ones < n:
        return None
    punished = np.append(0.0, np.full(size - 1, 2 * penalty))

    def at(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        odds = sum((float(b) * x for b, x in zip(point, factors, strict=True)), F.lit(0.0))
        known = rows.select("*", odds.alias("z")).withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
        loss = F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))) - F.col(outcome) * F.col("z")
        slopes = [F.avg((F.col("p") - F.col(outcome)) * x) for x in factors]
        bends = [F.avg(F.col("p") * (1 - F.col("p")) * factors[i] * factors[j]) for i, j in pairs]
        values = np.array(known.agg(*[c.alias(f"s{i}") for i, c in enumerate([F.avg(loss), *slopes, *bends])]).first())
        curve = np.zeros((size, size))
        for (i, j), v in zip(pairs, values[size + 1 :], strict=True):
            curve[i, j] = curve[j, i] = v
        return (
            values[0] + float(punished @ point**2) / 2,
            values[1 : size + 1] + punished * point,
            curve + np.diag(punished),
        )

    point = np.append(math.log(ones / (n - ones)), np.zeros(size - 1))
    loss, slope, curve = at(point)
    while True:
        step = np.linalg.solve(curve, slope)
        share = 1.0
        # A whole step may lead too far from the minimum; half of it, or half
        # of that, never does.
        while (tried := at(point - share * step))[0] > loss and share * np.abs(step).max() > 1e-12:
            share /= 2
        gain = loss - tried[0]
        if gain > 0:
            point = point - share * step
        if gain <= LEAST_GAIN:
            return point
        loss, slope, curve = tried


def close_odds_factors(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """For each factor, by how much one standard deviation more of it
    multiplies the odds of being closed, and under ``baseline`` the odds of a
    post that is average in all of them. No rows unless some posts are
    closed and some are not."""
    names = [f"f{i}" for i in range(len(FACTORS))]
    rows = stored_table(close_factors(posts, languages), "close-factors")
    fitted = fit_log_odds(scaled(rows, names), "closed", names)
    found = [] if fitted is None else list(zip([BASELINE, *FACTORS], np.exp(fitted).tolist(), strict=True))
    return posts.sparkSession.createDataFrame(found, "factor string, odds_ratio double")


def close_odds_factors_job(spark: SparkSession, root: str) -> DataFrame:
    return close_odds_factors(read_posts(spark, root), prepare_languages(read_language_table(spark, root)))
