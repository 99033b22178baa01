"""Text functions as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default pattern of a supported paradigm: "Ye" followed by any number of "s",
# matched anywhere in the cell, case-sensitive ("Yet" matches, "yes" does not).
YES_PATTERN = "Yes*"

# A title term: a maximal run of Unicode letters or decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_words(c: Column | str) -> Column:
    """Pieces after splitting on single U+0020 spaces: the number of spaces
    plus one. Empty pieces count, so ``'a  b'`` gives 3 and ``''`` gives 1.
    Tabs and line breaks do not split. Null stays null.

    Counted as a length difference, which avoids building the split array
    for bodies of tens of thousands of characters.
    """
    c = _as_col(c)
    spaces = F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))
    return (spaces + F.lit(1)).cast("long")


def replace_crlf(c: Column | str, replacement: str = " ") -> Column:
    """Replace each CR LF pair, left to right without overlap. Lone CR or LF stay."""
    return F.replace(_as_col(c), F.lit("\r\n"), F.lit(replacement))


def regex_flag(c: Column | str, pattern: str = YES_PATTERN) -> Column:
    """1 where the unanchored, case-sensitive regex matches, else 0 (null gives 0)."""
    return F.when(F.coalesce(_as_col(c).rlike(pattern), F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def canonical(c: Column | str) -> Column:
    """Leading and trailing spaces removed, then Unicode lower case."""
    return F.lower(F.trim(_as_col(c)))


def title_terms(c: Column | str) -> Column:
    """Array of lower-cased terms: maximal runs of Unicode letters or digits."""
    return F.transform(F.regexp_extract_all(_as_col(c), F.lit(TERM_PATTERN), 0), lambda t: F.lower(t))
