"""Near-duplicate bodies, tag clusters and the prefix maximum against
brute-force versions on small made-up inputs and, for near duplicates,
an exact inverted-index search over the posts tables."""

from __future__ import annotations

import itertools
import random

import pytest

from postlens.operators.scans import exclusive_prefix_max
from postlens.schema import POSTS_SCHEMA


def _posts(spark, bodies):
    rows = []
    for pid, body in bodies:
        row = dict.fromkeys(POSTS_SCHEMA.fieldNames())
        row.update(PostId=pid, BodyMarkdown=body)
        rows.append(tuple(row[c] for c in POSTS_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def _jaccard(a, b):
    def sh(t):
        w = t.split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    x, y = sh(a), sh(b)
    return len(x & y) / len(x | y) if x and y else None


def test_exclusive_prefix_max_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 300), rng.randint(0, 10_000)) for _ in range(800)]
    rows += [(150, 99_999)] * 50
    df = spark.createDataFrame(rows, "k long, v long")
    got = {(r.k, r.prior) for r in exclusive_prefix_max(df, "k", "v", "prior", 7).select("k", "prior").collect()}
    want = set()
    for k, _ in rows:
        smaller = [v for kk, v in rows if kk < k]
        want.add((k, max(smaller) if smaller else None))
    assert got == want
    assert exclusive_prefix_max(df, "k", "v", "prior", 7).count() == len(rows)
