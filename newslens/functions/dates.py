"""Parsing and bucketing of the feed's date and time fields.

The feed writes days as ``yyyyMMdd`` strings and times as 14-digit
``yyyyMMddHHmmss`` numbers in UTC. Times are built arithmetically with an
explicit UTC zone, so results never depend on the session's time zone, and
calendar buckets are taken from the digits themselves for the same reason.
Invalid values become NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def parse_day(col: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; malformed or impossible dates give NULL."""
    return F.try_to_date(_as_col(col), "yyyyMMdd")


def parse_month(col: Column | str) -> Column:
    """``yyyyMM`` text to the first day of that month; NULL when invalid."""
    return F.try_to_date(_as_col(col), "yyyyMM")


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _valid_feed_time(v: Column) -> Column:
    # 14 digits, and seconds below 60 (make_timestamp would roll 60 over).
    return v.between(10**13, 10**14 - 1) & ((v % 100) < 60)


def parse_feed_time(col: Column | str) -> Column:
    """14-digit ``yyyyMMddHHmmss`` number (UTC) to a timestamp; NULL when invalid."""
    v = _as_col(col)
    ts = F.try_make_timestamp(
        F.floor(v / 10**10).cast("int"),
        (F.floor(v / 10**8) % 100).cast("int"),
        (F.floor(v / 10**6) % 100).cast("int"),
        (F.floor(v / 10**4) % 100).cast("int"),
        (F.floor(v / 100) % 100).cast("int"),
        (v % 100).cast("int"),
        F.lit("UTC"),
    )
    return F.when(_valid_feed_time(v), ts)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    secs = F.unix_seconds(_as_col(ts))
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_label(day: Column | str) -> Column:
    """``MM-yyyy`` label of a date."""
    return F.date_format(_as_col(day), "MM-yyyy")


def day_label(day: Column | str) -> Column:
    """``dd-MM-yyyy`` label of a date."""
    return F.date_format(_as_col(day), "dd-MM-yyyy")


def month_end_epoch(month_end: Column | str) -> Column:
    """Seconds from 1970-01-01 to a date at 00:00 UTC."""
    return F.unix_date(_as_col(month_end)).cast("long") * SECONDS_PER_DAY
