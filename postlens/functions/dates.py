"""Date parsing as Column expressions (all JVM-side, codegen friendly).

Post dates arrive as zone-less text. Parsing builds a TIMESTAMP_NTZ from the
matched parts with ``try_make_timestamp_ntz``, so impossible dates become
null, no time zone or daylight-saving rule is applied, and the session time
zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute:second, one- or two-digit parts, four-digit year.
MDY_HMS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
# year-month-day, optionally followed by two-digit hour:minute:second.
YMD = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
YMD_HMS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).cast("int")


def _from_parts(c: Column, pattern: str, order: tuple[int, int, int], has_time: bool) -> Column:
    y, m, d = (_part(c, pattern, i) for i in order)
    if has_time:
        hh, mi, ss = (_part(c, pattern, i) for i in (4, 5, 6))
    else:
        hh = mi = ss = F.lit(0)
    # Second 60 would roll into the next minute; the text is invalid instead.
    return F.when(
        c.rlike(pattern) & (ss < 60),
        F.try_make_timestamp_ntz(y, m, d, hh, mi, ss),
    )


def try_parse_mdy(c: Column | str) -> Column:
    """Parse ``M/d/yyyy H:m:s``; anything else (another format, an impossible
    date, '' or null) gives null."""
    c = _as_col(c)
    return _from_parts(c, MDY_HMS, (3, 1, 2), True)


def parse_mdy_strict(c: Column | str) -> Column:
    """As :func:`try_parse_mdy`, but non-null text that does not parse raises."""
    c = _as_col(c)
    parsed = try_parse_mdy(c)
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparsable date: "), c))
    )


def _ymd_hms(c: Column) -> Column:
    y, m, d, hh, mi, ss = (_part(c, YMD_HMS, i) for i in range(1, 7))
    return F.when(c.rlike(YMD_HMS) & (ss < 60), F.try_make_timestamp_ntz(y, m, d, hh, mi, ss))


def _ymd(c: Column) -> Column:
    y, m, d = (_part(c, YMD, i) for i in range(1, 4))
    return F.when(c.rlike(YMD), F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)))


def parse_any_date(c: Column | str) -> Column:
    """Parse text in the first format that fits the whole value:
    ``M/d/yyyy H:m:s``, then ``yyyy-MM-dd`` (midnight), then
    ``yyyy-MM-dd HH:mm:ss``. Anything else gives null."""
    c = _as_col(c)
    return F.coalesce(try_parse_mdy(c), _ymd(c), _ymd_hms(c))


def _seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds between zone-less timestamps, in any session time zone."""
    return (later - earlier).cast("interval second").cast("decimal(18,6)")


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (negative when reversed).
    Zone-less timestamps differ by wall-clock time, with no DST shift."""
    return _seconds_between(later, earlier).cast("double") / F.lit(3_600.0)


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days from ``earlier`` to ``later``."""
    return _seconds_between(later, earlier).cast("double") / F.lit(86_400.0)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    micros = F.unix_micros(_as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_as_utc_instant(c: Column | str) -> Column:
    """The instant whose UTC wall-clock time is the zone-less value."""
    return F.timestamp_micros((_seconds_between(_as_col(c), _epoch_ntz()) * 1_000_000).cast("long"))


def utc_wall_clock(ts: Column | str) -> Column:
    """The zone-less UTC wall-clock time of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_as_col(ts)), _epoch_ntz())
