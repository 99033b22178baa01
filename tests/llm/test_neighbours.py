"""Neighbours found against brute force, and vectors that take no part."""

from __future__ import annotations

import numpy as np

from postlens.llm import neighbours


def test_recall_and_exact_scores(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    table = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(np.float64)
    at = {i: k for k, i in enumerate(ids)}
    found: dict[int, list] = {}
    for r in neighbours.nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert np.isclose(r.score, vectors[at[r.query_id]] @ vectors[at[r.vec_id]], atol=1e-12)
    assert sorted(found) == [i for i in ids if i % 20 == 0]
    hits = 0
    for query, got in found.items():
        scores = vectors @ vectors[at[query]]
        scores[at[query]] = -np.inf
        hits += len(set(got) & set(ids[np.lexsort((ids, -scores))[:20]]))
        assert len(set(got)) == 20
    assert hits >= 0.95 * 20 * len(found)


def test_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(90, None), (91, [0.0, 0.0]), (92, [nan, 1.0]), (93, [None, 1.0]), (94, [inf, 1.0]), (95, [1.0]), (None, [1.0, 1.0])]
    rows = [(i, [1.0, 2.0]) for i in range(30)] + [(40, [3.0, 1.0]), (40, [3.0, 1.0])] + odd
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, block int")
    got = neighbours.nearest(vectors, vectors.filter("vec_id in (0, 90, 91, 92)")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, k + 1, i) for k, i in enumerate([*range(1, 20), 20])]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0
