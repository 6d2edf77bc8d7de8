"""Period keys derived from dates and instants.

Instants are turned into UTC calendar dates from their epoch microseconds, so
the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return month_start(utc_date(ts))


def yyyymm(d: Column | str) -> Column:
    """A date as 'yyyyMM' text."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "yyyyMM")
