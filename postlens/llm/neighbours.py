"""Approximate nearest neighbours by counting collisions of projections.

Vectors lie in blocks. In a block, each of many random projections is a sorted array
of projected values. A query looks at a window around its own value in every
array and counts how often it meets each vector. Widening all windows by the
same factor acts like hashing with wider buckets, without a new index. Vectors met often enough are verified by
their inner product with the query.

Largest inner product becomes smallest distance by one more dimension, which
brings every vector to the length of the longest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.common import stored
from postlens.sources.tables import read_table
from postlens.workers import ship_by_value

NEIGHBOURS = 20
BLOCK_ROWS = 16_384
QUERY_ROWS = 4096  # queries that meet a block in one task
PROJECTIONS = 64
# Of each block, the vectors met most often are verified: this share, or this many.
VERIFIED_SHARE = 0.1
VERIFIED_LEAST = 400
# The least of them must lie in this share of the windows; else all widen.
COLLISIONS = 0.6
FIRST_WIDTH = 1.4  # in standard deviations of the projected values
WIDEN = 1.3


class Projections:
    """The sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors = vectors
        draw = np.random.default_rng(5)
        # Whole sets of perpendicular directions tell more than independent ones.
        size = vectors.shape[1] + 1
        sets = [np.linalg.qr(draw.normal(size=(size, size)))[0] for _ in range(-(-PROJECTIONS // size))]
        self.lines = np.hstack(sets)[:, :PROJECTIONS]
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        values = vectors @ self.lines[:-1] + rest[:, None] * self.lines[-1]
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.sort(values, axis=0).T.copy()
        self.width = FIRST_WIDTH * values.std() + 1e-12
        self.longest = longest

    def met(self, query: np.ndarray) -> np.ndarray:
        """Rows that enough windows around the query hold. The query is
        brought to the vectors' length, which doesn't change its order."""
        at = (query * (self.longest / np.sqrt(query @ query))) @ self.lines[:-1]
        need = min(len(self.vectors), max(VERIFIED_LEAST, int(VERIFIED_SHARE * len(self.vectors))))
        width = self.width
        while True:
            # Windows hold most of each array, so what lies outside is counted.
            outside = []
            for order, values, x in zip(self.order, self.values, at, strict=True):
                first, last = np.searchsorted(values, (x - width, x + width))
                outside += [order[:first], order[last:]]
            collisions = PROJECTIONS - np.bincount(np.concatenate(outside), minlength=len(self.vectors))
            threshold = np.partition(collisions, -need)[-need]
            if threshold >= COLLISIONS * PROJECTIONS:
                return np.flatnonzero(collisions >= threshold)
            width *= WIDEN


def _search(count: int, longest: float):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if rows.num_rows and queries.num_rows:
            rows = rows.sort_by("vec_id")
            ids, width = rows["vec_id"].to_numpy(), len(rows["v"][0])
            index = Projections(rows["v"].combine_chunks().flatten().to_numpy().reshape(-1, width), longest)
            wanted = queries["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            for query_id, query in zip(queries["vec_id"].to_pylist(), wanted, strict=True):
                found = index.met(query)
                found = found[ids[found] != query_id]
                # Summed row by row, so that equal vectors score exactly the same.
                scores = (index.vectors[found] * query).sum(1)
                best = np.lexsort((ids[found], -scores))[:count]
                out.append((np.full(len(best), query_id), ids[found][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: for each query the
    ``count`` vectors found with the largest inner product, ties by vec_id.

    Both tables have vec_id (integer) and embedding. A query never finds its own id.
    Vectors that are null, zero, or hold a null or non-finite component take
    no part; nor do those whose length isn't the most common one. Every vector is
    indexed and every query meets every block.
    """

    def usable(table: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return table.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).filter(F.col("vec_id").isNotNull() & whole)

    rows, wanted = stored(usable(vectors), "vectors"), usable(queries)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    size, total, longest = common if common else (0, 0, 1.0)
    rows, wanted = (t.filter(F.size("v") == size) for t in (rows, wanted))
    blocks, chunks = -(-total // BLOCK_ROWS) or 1, -(-wanted.count() // QUERY_ROWS) or 1

    def dealt(table: DataFrame, own: str, into: int, other: str, times: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id", "v"), F.lit(into)).alias(own)
        return table.select("vec_id", "v", part, F.explode(F.expr(f"sequence(0L, {times - 1}L)")).alias(other))

    rows = dealt(rows, "block", blocks, "chunk", chunks).groupBy("block", "chunk")
    wanted = dealt(wanted, "chunk", chunks, "block", blocks).groupBy("block", "chunk")
    found = rows.cogroup(wanted).applyInArrow(_search(count, longest), "query_id long, vec_id long, score double").distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))


ship_by_value(__name__)
