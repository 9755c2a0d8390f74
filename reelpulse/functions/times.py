"""Time parameters: every ``as_of`` is an explicit UTC instant, never the clock."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-12-01 00:00:00"


def to_instant(value: str | datetime | date) -> datetime:
    """Parse ``value`` as a UTC instant; naive values are taken as UTC."""
    if isinstance(value, datetime):
        dt = value
    elif isinstance(value, date):
        dt = datetime(value.year, value.month, value.day)
    else:
        dt = datetime.fromisoformat(str(value).strip().replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def ts(value: str | datetime | date) -> Column:
    """A timestamp literal for the UTC instant ``value``."""
    return F.lit(to_instant(value)).cast("timestamp")


def day_of(value: str | datetime | date) -> date:
    """The UTC calendar date of ``value``."""
    return to_instant(value).date()


def day(value: str | datetime | date) -> Column:
    return F.lit(day_of(value))


def minus(value: str | datetime | date, **delta: float) -> Column:
    """Timestamp literal ``value - timedelta(**delta)``, folded on the driver."""
    return F.lit(to_instant(value) - timedelta(**delta)).cast("timestamp")


def utc_midnight(value: str | datetime | date) -> Column:
    d = day_of(value)
    return F.lit(datetime(d.year, d.month, d.day, tzinfo=timezone.utc)).cast("timestamp")
