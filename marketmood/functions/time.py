"""Instants, buckets and exchange wall-clock times.

Every function here gives the same result whatever the session time zone: buckets and days
are computed from epoch seconds, and wall-clock parsing takes an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored time format: millisecond precision and a +hhmm offset, e.g. 2018-11-20T09:31:05.000-0600.
STORED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(s) -> Column:
    """Parse a stored time string with its offset into an instant; null if it does not parse."""
    return F.try_to_timestamp(_col(s), F.lit(STORED_TIME_FORMAT))


def format_timestamp(ts) -> Column:
    """Render an instant in UTC in the stored format, ``2018-11-20T15:31:05.000+0000``."""
    utc_wall = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("+0000"))


def time_bucket(ts, minutes: int = 30) -> Column:
    """Floor an instant to its ``minutes``-wide bucket in UTC, seconds zeroed.

    ``minutes`` must divide 60, so that buckets start at the same minutes of every hour.
    """
    if minutes <= 0 or 60 % minutes:
        raise ValueError("bucket width must divide 60 minutes")
    width = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / width) * width)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def account_age_days(created, as_of) -> Column:
    """Whole days elapsed between two instants (24-hour units, not calendar midnights)."""
    return F.floor((F.unix_micros(_col(as_of)) - F.unix_micros(_col(created))) / _MICROS_PER_DAY).cast("bigint")


def account_age_at_least(created, as_of, days: int = 2) -> Column:
    """True when at least ``days`` whole days lie between ``created`` and ``as_of``."""
    return (F.unix_micros(_col(as_of)) - F.unix_micros(_col(created))) >= days * _MICROS_PER_DAY


def tick_timestamp(date, hour, minute, tz) -> Column:
    """Exchange wall clock (``yyyyMMdd``, ``HH``, ``mm`` text) in zone ``tz`` as an instant.

    Any part that is not exactly that many digits, or a value out of range, gives null.
    """
    d, h, m = _col(date), _col(hour), _col(minute)
    ok = d.rlike(r"\A\d{8}\z") & h.rlike(r"\A\d{2}\z") & m.rlike(r"\A\d{2}\z")
    ts = F.try_make_timestamp(
        F.substring(d, 1, 4).try_cast("int"),
        F.substring(d, 5, 2).try_cast("int"),
        F.substring(d, 7, 2).try_cast("int"),
        h.try_cast("int"),
        m.try_cast("int"),
        F.lit(0).cast("decimal(8,6)"),
        _col(tz),
    )
    return F.when(ok, ts)


def parse_day(date) -> Column:
    """``yyyyMMdd`` text as a date; null unless it is eight digits of a real day."""
    d = _col(date)
    return F.when(d.rlike(r"\A\d{8}\z"), F.try_to_date(d, "yyyyMMdd"))
