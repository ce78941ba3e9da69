"""Date-text parsing into ``timestamp_ntz`` without depending on the session time zone.

Each supported format is a Java-style pattern from a small set. A value is
matched against the patterns in order; the first one that matches *and* names a
real calendar instant wins. Impossible dates (Feb 31, month 13) give null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each supported pattern: a guard regex, and the value as ISO text once the guard has matched.
_PATTERNS = {
    "yyyy-MM-dd": (r"^\d{4}-\d{2}-\d{2}\z", lambda c: c),
    "M/d/yyyy": (r"^\d{1,2}/\d{1,2}/\d{4}\z", lambda c: _iso_date(c)),
    "yyyy-MM-dd HH:mm:ss": (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", lambda c: c),
    "M/d/yyyy H:mm": (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z",
                      lambda c: F.concat(_iso_date(_part(c, " ", 1)), F.lit(" "), _part(c, " ", 2), F.lit(":00"))),
}

SUPPORTED_FORMATS = tuple(_PATTERNS)


def _part(c: Column, separator: str, n: int) -> Column:
    return F.split_part(c, F.lit(separator), F.lit(n))


def _iso_date(c: Column) -> Column:
    return F.concat_ws("-", _part(c, "/", 3), _part(c, "/", 1), _part(c, "/", 2))


def _parse_one(c: Column, fmt: str) -> Column:
    if fmt not in _PATTERNS:
        raise ValueError(f"unsupported date format {fmt!r}; use one of {SUPPORTED_FORMATS}")
    guard, iso = _PATTERNS[fmt]
    return F.when(c.rlike(guard), iso(c).try_cast("timestamp_ntz"))


def parse_timestamp(c: str | Column, formats: Sequence[str]) -> Column:
    """First successful reading of ``c`` in ``formats``; null when none fits."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[_parse_one(c, f) for f in formats])


def parse_timestamp_strict(c: str | Column, formats: Sequence[str], name: str) -> Column:
    """As :func:`parse_timestamp`, but a non-null value that fits no format fails the job."""
    c = F.col(c) if isinstance(c, str) else c
    parsed = parse_timestamp(c, formats)
    msg = F.concat(F.lit(f"unparseable date in {name}: "), c)
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(msg).cast("timestamp_ntz")).otherwise(parsed)


def add_months(ts: str | Column, months: str | Column) -> Column:
    """Calendar-month offset that keeps the time of day and clamps to month end.

    A date past the year 9999 becomes that year's last instant.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    months = F.col(months) if isinstance(months, str) else months
    last = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    return F.when(months > 12 * (9998 - F.year(ts)), last).otherwise(
        F.timestamp_add("MONTH", F.least(months, F.lit(120_000)), ts))


def month_index(ts: str | Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``); used as an interval-join bucket."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.year(ts) * 12 + F.month(ts) - 1
