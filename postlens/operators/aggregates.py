"""Grouped aggregates. All are two-phase hash aggregates in Spark: partial
sums and counts are combined on each map task, so only one small record
per group and task crosses the shuffle, whatever the group skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_PREFIX = "sum__"
COUNT_PREFIX = "count__"
ROWS = "rows__"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def nan_to_null(c: Column) -> Column:
    """Missing values for averaging: NaN counts as null."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def group_mean(df: DataFrame, keys: Sequence[str], columns: Iterable[str]) -> DataFrame:
    """Mean of each column per key, skipping nulls and NaN (null when none)."""
    return df.groupBy(*[_c(k) for k in keys]).agg(*[F.avg(nan_to_null(_c(c))).alias(c) for c in columns])


def group_mean_zero_default(df: DataFrame, keys: Sequence[str], columns: Iterable[str]) -> DataFrame:
    """Sum divided by the group's row count: a missing value adds 0 and still
    counts. Counts are 64-bit, so large groups cannot overflow."""
    return df.groupBy(*[_c(k) for k in keys]).agg(
        *[F.avg(F.coalesce(nan_to_null(_c(c)), F.lit(0.0))).alias(c) for c in columns]
    )


def group_sum(df: DataFrame, key: str, column: str, alias: str | None = None) -> DataFrame:
    """Sum per key, nulls skipped; an all-null group gives 0."""
    return df.groupBy(_c(key)).agg(
        F.coalesce(F.sum(_c(column).cast("double")), F.lit(0.0)).alias(alias or column)
    )


def group_summary(df: DataFrame, keys: Sequence[str], columns: Iterable[str], zero_default: bool = True) -> DataFrame:
    """A storable partial aggregate: per key, the sum and non-null count of
    each column and the row count. Summaries of disjoint slices merge
    exactly with :func:`merge_summaries`."""
    aggs = [F.count(F.lit(1)).alias(ROWS)]
    for c in columns:
        v = nan_to_null(_c(c))
        aggs.append(F.sum(F.coalesce(v, F.lit(0.0)) if zero_default else v).alias(SUM_PREFIX + c))
        aggs.append(F.count(v).alias(COUNT_PREFIX + c))
    return df.groupBy(*[_c(k) for k in keys]).agg(*aggs)


def merge_summaries(summaries: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Add summaries over the union of their keys (null keys group together)."""
    union = summaries[0]
    for s in summaries[1:]:
        union = union.unionByName(s)
    value_cols = [c for c in union.columns if c not in keys]
    return union.groupBy(*[_c(k) for k in keys]).agg(*[F.sum(_c(c)).alias(c) for c in value_cols])


def finalize_summary(summary: DataFrame, keys: Sequence[str], columns: Iterable[str], zero_default: bool = True) -> DataFrame:
    """Means from a summary: sum over rows (zero default) or over non-null values."""
    out = [_c(k) for k in keys]
    for c in columns:
        denom = _c(ROWS) if zero_default else _c(COUNT_PREFIX + c)
        out.append(F.try_divide(_c(SUM_PREFIX + c).cast("double"), denom.cast("double")).alias(c))
    return summary.select(*out)


def dedupe_keep_last(df: DataFrame, key: str, ordinal: str) -> DataFrame:
    """One row per key: the row with the greatest ordinal wins (last in file
    order). Null keys are dropped, as they can never be looked up."""
    others = [c for c in df.columns if c != key]
    picked = df.filter(_c(key).isNotNull()).groupBy(_c(key)).agg(
        F.max_by(F.struct(*[_c(c) for c in others]), _c(ordinal)).alias("__last")
    )
    return picked.select(_c(key), *[F.col("__last").getField(c).alias(c) for c in others])
