"""Time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_day(timestamp: Column | str) -> Column:
    epoch_days = F.floor(F.unix_seconds(timestamp) / timedelta(days=1).total_seconds())
    return F.date_from_unix_date(epoch_days.cast("int"))
