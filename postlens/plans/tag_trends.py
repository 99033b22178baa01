"""How tags change over time: months in which a tag's share of all posts
moved to a new level, and how long its posts stay open."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.dates import days_between, try_parse_mdy
from postlens.plans.post_reports import monthly_tag_trend
from postlens.plans.sql_text import mdy
from postlens.sources.tables import read_posts
from postlens.workers import ship_by_value

BREAK_PENALTY = 5.0


def best_stretches(counts: np.ndarray, totals: np.ndarray, penalty: float) -> list[list[int]]:
    """For each row of monthly ``counts``, where its stretches begin.

    The cheapest way to cut the months before each one is found from the
    cheapest ways for all earlier months, for all rows at once."""
    rows, months = counts.shape
    before = np.concatenate([np.zeros((rows, 1)), np.cumsum(counts, axis=1)], axis=1)
    all_before = np.append(0.0, np.cumsum(totals))
    cost, came_from = np.zeros((rows, months + 1)), np.zeros((rows, months + 1), np.int64)
    cost[:, 0] = -penalty
    for end in range(1, months + 1):
        p = before[:, end : end + 1] - before[:, :end]
        a = all_before[end] - all_before[:end]
        own = np.where(p > 0, p * np.log(a / np.where(p > 0, p, 1.0)), 0.0)
        ways = cost[:, :end] + own + penalty
        came_from[:, end] = ways.argmin(axis=1)
        cost[:, end] = ways.min(axis=1)
    found = []
    for row in range(rows):
        starts, end = [], months
        while end:
            end = int(came_from[row, end])
            starts.append(end)
        found.append(starts[::-1])
    return found


def tag_trend_breaks(posts: DataFrame, penalty: float = BREAK_PENALTY) -> DataFrame:
    """Each main tag's history cut into stretches of months with a steady
    share of all posts. A cut has to explain the counts better by
    ``penalty`` (in units of log likelihood) than no cut."""
    trend = monthly_tag_trend(posts).select("month", "Tag1", "posts")
    # One number per calendar month is all that every task needs to know.
    totals = trend.groupBy("month").agg(F.sum("posts").alias("posts")).orderBy("month").collect()
    months, sizes = [r["month"] for r in totals], np.array([r["posts"] for r in totals], np.float64)
    place = {m: i for i, m in enumerate(months)}
    per_tag = trend.filter(F.col("Tag1").isNotNull()).groupBy("Tag1").agg(
        F.collect_list("month").alias("months"), F.collect_list("posts").alias("posts")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.zeros((len(batch), len(months)))
            for row, (ms, ps) in enumerate(zip(batch["months"], batch["posts"], strict=True)):
                counts[row, [place[m] for m in ms]] = ps
            out = []
            for row, starts in enumerate(best_stretches(counts, sizes, penalty)):
                for a, b in zip(starts, [*starts[1:], len(months)], strict=True):
                    p = int(counts[row, a:b].sum())
                    out.append((batch["Tag1"].iloc[row], months[a], months[b - 1], p, p / sizes[a:b].sum()))
            yield pd.DataFrame(out, columns=["Tag1", "from_month", "to_month", "posts", "share"])

    return per_tag.mapInPandas(cut, "Tag1 string, from_month date, to_month date, posts long, share double")


def time_to_close_by_tag(posts: DataFrame) -> DataFrame:
    """For each main tag and age in days at which posts were closed, the share
    of posts still open after it.

    A post that is open still counts for as long as it was watched: up to
    the latest date in the table. Rows are reduced to counts per tag and day
    before they are put in order."""
    dated = posts.select(
        "Tag1", try_parse_mdy("PostCreationDate").alias("created_at"), try_parse_mdy("PostClosedDate").alias("closed_at"),
        F.col("PostClosedDate").isNull().alias("open"),
    )
    last = dated.agg(F.greatest(F.max("created_at"), F.max("closed_at")).alias("last")).first()["last"]
    until = F.when(F.col("open"), F.lit(last).cast("timestamp_ntz")).otherwise(F.col("closed_at"))
    aged = dated.filter("created_at IS NOT NULL").select(
        "Tag1", "open", F.floor(days_between(until, F.col("created_at"))).alias("day"), (until >= F.col("created_at")).alias("valid")
    )
    days = aged.filter("valid").groupBy("Tag1", "day").agg(
        F.count(F.lit(1)).alias("left"), F.count_if(~F.col("open")).alias("closed")
    )
    by_day = Window.partitionBy("Tag1").orderBy("day")
    at_risk = F.sum("left").over(Window.partitionBy("Tag1").orderBy(F.desc("day")))
    days = days.withColumn("at_risk", at_risk).filter("closed > 0")
    # The product over days is the exponential of a sum of logarithms; once
    # every watched post is closed it stays 0.
    stays = F.when(F.col("closed") < F.col("at_risk"), F.log(1 - F.col("closed") / F.col("at_risk")))
    none_left = F.max(stays.isNull()).over(by_day)
    still_open = F.when(none_left, 0.0).otherwise(F.exp(F.sum(stays).over(by_day)))
    return days.select("Tag1", "day", "at_risk", "closed", still_open.alias("still_open"))


def tag_trend_breaks_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_trend_breaks(read_posts(spark, root))


def time_to_close_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_close_by_tag(read_posts(spark, root))


# DuckDB SQL stating how long posts stay open.
TIME_TO_CLOSE_BY_TAG_SQL = f"""
WITH dated AS (
  SELECT Tag1, PostClosedDate IS NULL AS open, {mdy('PostCreationDate')} AS created_at, {mdy('PostClosedDate')} AS closed_at
  FROM posts
),
ended AS (
  SELECT *, CASE WHEN open THEN (SELECT greatest(max(created_at), max(closed_at)) FROM dated) ELSE closed_at END AS until
  FROM dated
),
aged AS (
  SELECT Tag1, open, floor((epoch_us(until) - epoch_us(created_at)) / 86400000000.0)::BIGINT AS day
  FROM ended WHERE until >= created_at
),
days AS (
  SELECT d.Tag1, d.day, count(*) FILTER (a.day >= d.day) AS at_risk, count(*) FILTER (a.day = d.day AND NOT a.open) AS closed
  FROM (SELECT DISTINCT Tag1, day FROM aged WHERE NOT open) d JOIN aged a ON a.Tag1 IS NOT DISTINCT FROM d.Tag1
  GROUP BY d.Tag1, d.day
)
SELECT Tag1, day, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY Tag1 ORDER BY day) AS still_open
FROM days"""

ship_by_value(__name__)
