"""Time-zone independent calendar helpers: every date here is a UTC date."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_US).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _HOUR_US) * _HOUR_US)


def run_date(ds: str) -> date:
    """Parse a ``yyyyMMdd`` run date."""
    return datetime.strptime(ds, "%Y%m%d").date()


def day_end(ds: str) -> datetime:
    """The first instant after run date ``ds`` (midnight UTC of the next day)."""
    d = run_date(ds)
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc) + timedelta(days=1)


def day_start(ds: str) -> datetime:
    d = run_date(ds)
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def run_dates(first: str, last: str) -> list[str]:
    """Every calendar date from ``first`` to ``last`` inclusive, as ``yyyyMMdd``."""
    d, end = run_date(first), run_date(last)
    out = []
    while d <= end:
        out.append(d.strftime("%Y%m%d"))
        d += timedelta(days=1)
    return out


def ds_to_date(ds: Column) -> Column:
    return F.to_date(ds, "yyyyMMdd")
