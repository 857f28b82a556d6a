"""Time rules.  All timestamps are zone-less wall-clock values (``timestamp_ntz``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_wallclock(text: Column) -> Column:
    """ISO text to a zone-less timestamp; a trailing offset is dropped, not applied."""
    return text.try_cast("timestamp_ntz")


def day_start(day: dt.date | str) -> Column:
    """Midnight at the start of ``day`` as a zone-less timestamp literal."""
    return F.lit(_as_date(day).isoformat()).cast("date").cast("timestamp_ntz")


def day_end(day: dt.date | str) -> Column:
    """Midnight after ``day``: the exclusive upper bound of a half-open day."""
    return F.lit((_as_date(day) + dt.timedelta(days=1)).isoformat()).cast("date").cast("timestamp_ntz")


def weekday_sunday0(ts: Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def format_day(ts: Column) -> Column:
    """``yyyy-MM-dd`` text of a date or timestamp."""
    return F.date_format(ts, "yyyy-MM-dd")


def _as_date(day: dt.date | str) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_spine(first_day: Column, last_day: Column) -> Column:
    """The days from ``first_day`` to ``last_day`` inclusive, as an array; empty when first is later."""
    return F.when(first_day <= last_day, F.sequence(first_day, last_day)).otherwise(F.array().cast("array<date>"))
