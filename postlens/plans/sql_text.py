"""Pieces of DuckDB SQL shared by the reference statements of the reports.

Each returns SQL text for one column expression, stating the same rule as
the Spark expression of the same name.
"""

from __future__ import annotations


def mdy(col: str) -> str:
    """month/day/year hour:minute:second with one- or two-digit parts."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} "
        f"[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') THEN try_strptime({col}, '%m/%d/%Y %H:%M:%S') END)"
    )


def any_date(col: str) -> str:
    """mdy, then year-month-day, then year-month-day hour:minute:second."""
    ymd = f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({col}, '%Y-%m-%d') END)"
    ymd_hms = (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )
    return f"coalesce({mdy(col)}, {ymd}, {ymd_hms})"


def word_count(col: str) -> str:
    """Spaces plus one (a space is one byte, so byte lengths count them)."""
    return f"(strlen({col}) - strlen(replace({col}, ' ', '')) + 1)::BIGINT"


def hours_between(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / 3600000000.0)"
