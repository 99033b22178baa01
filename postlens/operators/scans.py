"""Order-dependent operators expressed without a single-task window.

An unpartitioned window moves every row into one task. Instead, rows are
range-bucketed on the ordering key (bucket bounds come from approximate
quantiles, a bounded list of numbers), each bucket runs its own window,
and a tiny table of per-bucket results carries values across buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_buckets(df: DataFrame, key: str, buckets: int, out: str = "bucket") -> DataFrame:
    """Add a bucket number that never decreases as ``key`` grows.

    The bounds' rank error is kept below a quarter of one bucket's share of
    the rows, so buckets stay near equal in size however many there are."""
    probs = [i / buckets for i in range(1, buckets)]
    error = min(0.001, 0.25 / buckets)
    bounds = sorted(set(df.approxQuantile(key, probs, error))) if buckets > 1 else []
    splits = [float("-inf"), *[float(b) for b in bounds], float("inf")]
    keyed = df.withColumn("__key_double", F.col(key).cast("double"))
    if len(splits) == 2:
        return keyed.withColumn(out, F.lit(0.0)).drop("__key_double")
    bucketizer = Bucketizer(splits=splits, inputCol="__key_double", outputCol=out, handleInvalid="keep")
    return bucketizer.transform(keyed).drop("__key_double")


def exclusive_prefix_max(df: DataFrame, key: str, value: str, out: str, buckets: int) -> DataFrame:
    """For each row, the greatest ``value`` among rows with a strictly smaller
    ``key`` (null when there is none). ``key`` must be an integral column.

    Rows with equal keys never see each other (range frame ending at
    key - 1). Within a bucket a window computes the running maximum; the
    maxima of all earlier buckets come from a per-bucket table whose size
    is the bucket count.
    """
    b = range_buckets(df, key, buckets)
    in_bucket = F.max(value).over(
        Window.partitionBy("bucket").orderBy(F.col(key)).rangeBetween(Window.unboundedPreceding, -1)
    )
    b = b.withColumn("__in_bucket", in_bucket)
    per_bucket = b.groupBy("bucket").agg(F.max(value).alias("__bucket_max"))
    before = per_bucket.select(
        "bucket",
        F.max("__bucket_max")
        .over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("__before"),
    )
    joined = b.join(F.broadcast(before), "bucket", "left")
    return joined.withColumn(out, F.greatest("__in_bucket", "__before")).drop("bucket", "__in_bucket", "__before")


def totals_before(
    df: DataFrame, keys: list[str], bucket: str, order: str | list[str], sums: Sequence[str] = (), maxima: Sequence[str] = ()
) -> DataFrame:
    """For each row, the sums and maxima over the rows of its ``keys`` with a
    smaller ``order``, as columns named ``<column>_before`` (null when there
    is no such row).

    ``bucket`` must never decrease as ``order`` grows, and keys and order
    must tell rows apart. Rows with a null key or bucket are left out.

    Rows are sorted within one bucket of a key only; what earlier buckets add
    is carried over from a table of one row per key and bucket. So a key that
    holds most of the rows is still many tasks.
    """
    def totals(name: str) -> dict[str, Column]:
        return {f"{c}{name}": F.sum(c) for c in sums} | {f"{c}{name}": F.max(c) for c in maxima}

    df = df.dropna(subset=[*keys, bucket])
    here = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    inside = df.withColumns({name: total.over(here) for name, total in totals("__here").items()})
    carried = df.groupBy(*keys, bucket).agg(*[total.alias(name[:-2]) for name, total in totals("__").items()])
    carried = carried.select(*keys, bucket, *[t.over(earlier).alias(name) for name, t in totals("__carried").items()])
    both = {
        **{f"{c}_before": F.coalesce(F.col(f"{c}__here") + F.col(f"{c}__carried"), f"{c}__here", f"{c}__carried") for c in sums},
        **{f"{c}_before": F.greatest(f"{c}__here", f"{c}__carried") for c in maxima},
    }
    # Nothing is carried over to a key's first bucket, often its only one.
    carried = carried.filter(" OR ".join(f"`{name}` IS NOT NULL" for name in totals("__carried")))
    return inside.join(carried, [*keys, bucket], "left").select(*df.columns, *[v.alias(k) for k, v in both.items()])
