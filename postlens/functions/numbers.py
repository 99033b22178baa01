"""Which text is a number: plain decimal notation over the whole value.

Casts alone accept more, such as ``12d``, ``0x1p3``, ``NaN`` or edge spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer: optional sign, digits.
LONG_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number with optional fraction and exponent.
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def try_parse(c: Column, kind: T.DataType) -> Column:
    """``c`` as ``kind``; null where the text is not a value of it."""
    typed = c.try_cast(kind)
    if isinstance(kind, T.IntegralType):
        return F.when(c.rlike(LONG_TEXT), typed)
    if isinstance(kind, T.NumericType):
        return F.when(c.rlike(DOUBLE_TEXT), typed)
    return typed
