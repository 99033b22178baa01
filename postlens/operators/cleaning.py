"""Projection, derivation and null handling (table-to-table operators)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.text import YES_PATTERN, regex_flag

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def fill_null_constant(df: DataFrame) -> DataFrame:
    """Replace nulls with zero in every column: text gets '0', integers 0,
    floating point 0.0 (NaN too). Other types (timestamps, arrays) keep nulls."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit("0"))
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.coalesce(F.nanvl(c, F.lit(None).cast(f.dataType)), F.lit(0.0).cast(f.dataType))
        elif isinstance(f.dataType, _NUMERIC):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def fill_null_min(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in each listed numeric column with that column's minimum
    over the whole frame.

    The minima come from one global aggregate, partial-aggregated on every
    partition; its single row (one number per column) is fetched and the
    fill becomes a projection with constants. No window over the whole
    table, which would pull every row into one task, and no join.
    """
    columns = list(columns)
    mins = df.agg(*[F.min(F.col(f"`{c}`")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return df.withColumns(
        {c: F.coalesce(F.col(f"`{c}`"), F.lit(mins[i]).cast(df.schema[c].dataType)) for i, c in enumerate(columns)}
    )


def encode_flags(df: DataFrame, columns: Iterable[str], pattern: str = YES_PATTERN) -> DataFrame:
    """Turn each listed free-text column into 1 where ``pattern`` matches, else 0."""
    return df.withColumns({c: regex_flag(F.col(f"`{c}`"), pattern) for c in columns})


def replace_values(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole, exactly equal text cells in every string column."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            out = c
            for old, new in mapping.items():
                out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
            c = out
        exprs.append(c.alias(f.name))
    return df.select(*exprs)
