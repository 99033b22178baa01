"""User-supplied Python functions over columns and records.

The library's own jobs use none of these: every function they need has a
native Spark form. They exist for callers whose logic has none, and they
use the Arrow-batched paths (Arrow-optimized row UDFs, pandas UDFs and
``mapInPandas``), never row-at-a-time pickling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from postlens.workers import ship_by_value

ship_by_value(__name__)


def map_elements(column: Column | str, func: Callable, return_type: DataType | str) -> Column:
    """Apply ``func`` to each value of a column (values arrive in Arrow batches)."""
    return F.udf(func, return_type, useArrow=True)(column)


def map_batches(column: Column | str, func: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Column:
    """Apply a vectorized ``func`` to batches of a column. ``func`` sees one
    batch at a time, so it must be row-wise in effect."""
    return F.pandas_udf(func, return_type)(column)


def map_records(
    df: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """Convert record batches to a different record type with ``func``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield func(batch)

    return df.mapInPandas(run, schema)
