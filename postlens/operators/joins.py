"""Joins of the post facts to a dimension.

By default the join strategy is Spark's: a side is broadcast when its size
(from file statistics at planning, and from the measured shuffle output
under adaptive execution) is below ``spark.sql.autoBroadcastJoinThreshold``;
beyond it the join is shuffled and adaptive execution splits skewed keys.
That costs no extra job. With ``max_broadcast_rows`` the caller asks for an
explicit row-count check before broadcasting instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the (small) side, so it
    stays cheap even when the side turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _cond(left: DataFrame, right: DataFrame, left_key: str, right_key: str, null_safe: bool) -> Column:
    lk, rk = left[f"`{left_key}`"], right[f"`{right_key}`"]
    return lk.eqNullSafe(rk) if null_safe else lk == rk


def left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    null_safe: bool = False,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Left equi-join on differently named keys; duplicate right keys
    multiply left rows. A null key matches only when ``null_safe``."""
    if max_broadcast_rows is not None:
        right = bounded_broadcast(right, max_broadcast_rows)
    return left.join(right, _cond(left, right, left_key, right_key, null_safe), "left")


def inner_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Inner equi-join: unmatched left rows disappear."""
    if max_broadcast_rows is not None:
        right = bounded_broadcast(right, max_broadcast_rows)
    return left.join(right, _cond(left, right, left_key, right_key, False), "inner")


def lookup_join(
    left: DataFrame,
    right_unique: DataFrame,
    left_key: str,
    right_key: str,
    nest_as: str | None = None,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Many-to-one lookup: attaches at most one right row, so the left row
    count is unchanged. ``right_unique`` must hold one row per key (see
    :func:`postlens.operators.aggregates.dedupe_keep_last`). With
    ``nest_as`` the matched row is attached as one nullable struct column.
    """
    if nest_as:
        others = [c for c in right_unique.columns if c != right_key]
        right_unique = right_unique.select(
            F.col(f"`{right_key}`"), F.struct(*[F.col(f"`{c}`") for c in others]).alias(nest_as)
        )
    out = left_join(left, right_unique, left_key, right_key, max_broadcast_rows=max_broadcast_rows)
    if nest_as:
        out = out.drop(right_unique[f"`{right_key}`"])
    return out
