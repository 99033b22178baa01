"""Helpers shared by the corpus operators: stored intermediate tables,
state kept by a Python worker, and connected components."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import new_work_dir, shuffles_removed
from postlens.workers import ship_by_value


# Column of row numbers, see ``numbered``.
ROW = "__row"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder below ``spark.checkpoint.dir``. A session in one local
    process that has none gets a temporary one; a cluster must name it."""
    context = spark.sparkContext
    if not (spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()):
        if context.master.startswith("local") and not context.master.startswith("local-cluster"):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-"))
    return new_work_dir(spark, name)


# Folders written inside each open ``passing_tables`` block, the innermost last.
_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that ``stored`` writes inside this block are removed at its end.

    Only for work whose result is stored with ``keep`` before the block ends:
    nothing computed later may still read the others.
    """
    _passing.append([])
    try:
        yield
    finally:
        for folder in _passing.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    What follows is computed from the files, so a lost executor costs only
    its own tasks, and every later reader sees the same rows.
    """
    path = work_dir(df.sparkSession, name)
    if _passing and not keep:
        _passing[-1].append(path)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_in_files(table: DataFrame) -> DataFrame:
    """A table just as it was read from files, with a column ``ROW`` that tells
    its rows apart: by their file and their place in it, so nothing is copied."""
    path = F.col("_metadata.file_path")
    files = sorted(r[0] for r in table.select(path).distinct().collect())
    numbers = table.sparkSession.createDataFrame(list(enumerate(files)), "__number long, __file string")
    placed = table.select("*", path.alias("__file"), F.col("_metadata.row_index").alias("__place"))
    row = F.shiftleft("__number", 40) + F.col("__place")
    return placed.join(F.broadcast(numbers), "__file").select(*[F.col(f"`{c}`") for c in table.columns], row.alias(ROW))


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column ``ROW`` that tells its rows apart, whatever ids
    they have. It is stored for this, unless it has that column already."""
    if ROW in df.columns:
        return df
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), name)


def per_process(key: Any, make: Callable[[], Any]) -> Any:
    """``make()``, called once in each Python worker process.

    Functions travel to the workers by value, so their module's globals are
    new in each task; this keeps a loaded tokenizer or a word cache between
    the tasks of a worker.
    """
    kept = vars(sys).setdefault("_postlens_kept", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]


def most_frequent(counted: DataFrame, limit: int) -> DataFrame:
    """The rows of a stored table with the largest ``n``, at most ``limit``.

    A small histogram finds the least count to take, so no task sorts or
    returns more rows than belong to the result. Counts within about one per cent of each other
    are taken together or not at all.
    """
    step = F.floor(F.log2("n") * 64)
    taken, least = 0, None
    for r in sorted(counted.groupBy(step.alias("step")).count().collect(), reverse=True):
        taken += r["count"]
        if taken > limit:
            break
        least = r["step"]
    return counted.filter(F.lit(False) if least is None else step >= least)


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in ``links``,
    a table of two columns of ids.

    Each round points every node's larger neighbours at the smallest one
    around it, then does the same with what it points at itself. Chains
    shorten by half or more in a round, no node's neighbours are ever
    gathered in one place, and the work ends when nothing changes.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outer = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = stored(inner.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")


ship_by_value(__name__)
