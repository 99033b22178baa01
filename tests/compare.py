"""Helpers to compare a Spark result with a DuckDB statement over the same
Parquet tables, as multisets of rows with a tolerance for floating point."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["posts", "post_exports", "language_pages", "language_table"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, tuple) and a and a[0] == "f" and isinstance(b, tuple) and b and b[0] == "f":
                assert math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
