"""UTC calendar values computed from absolute instants, whatever the session's time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000
_MILLIS_PER_DAY = 86_400_000


def _days(value: Column, per_day: int) -> Column:
    """Whole days, rounded down in integer arithmetic."""
    return F.call_function("div", value - F.pmod(value, F.lit(per_day)), F.lit(per_day)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(_days(F.unix_micros(col), _MICROS_PER_DAY))


def utc_date_of_millis(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    col = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(_days(col, _MILLIS_PER_DAY))


def utc_month(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_instant(text: str) -> Column:
    """A literal 'YYYY-MM-DD HH:MM:SS' read as UTC."""
    moment = datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    micros = (moment - epoch) // datetime.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
