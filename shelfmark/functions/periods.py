"""Report periods.

Every period is half-open, ``[start, end)``, and its bounds are computed in
Python from an explicit ``as_of`` instead of the wall clock.  Operators turn a
period into two comparisons against ``timestamp_ntz`` literals, which Catalyst
folds and pushes into the Parquet scan (and, for a month-partitioned log, into
partition pruning).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def _as_datetime(value: dt.date | dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def ts_lit(value: dt.date | dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, free of any session or machine time zone."""
    text = _as_datetime(value).isoformat(sep=" ")
    return F.lit(text).cast(TimestampNTZType())


@dataclass(frozen=True)
class Period:
    """A half-open interval of wall-clock time, ``start <= t < end``."""

    start: dt.datetime
    end: dt.datetime

    def __init__(self, start, end):
        object.__setattr__(self, "start", _as_datetime(start))
        object.__setattr__(self, "end", _as_datetime(end))
        if self.end < self.start:
            raise ValueError(f"period ends before it starts: {self.start} .. {self.end}")

    def contains(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        return (c >= ts_lit(self.start)) & (c < ts_lit(self.end))

    def month_labels(self) -> tuple[str, str]:
        """First and last calendar month covered, as ``yyyyMM``."""
        last = self.end - dt.timedelta(microseconds=1)
        return f"{self.start:%Y%m}", f"{last:%Y%m}"


def month_start(day: dt.datetime) -> dt.datetime:
    return dt.datetime(day.year, day.month, 1)


def add_months(day: dt.datetime, months: int) -> dt.datetime:
    """Shift by calendar months, clamping the day to the target month's end."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    next_first = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return day.replace(year=year, month=month, day=min(day.day, last_day))


def previous_month(as_of) -> Period:
    """The calendar month before ``as_of``'s month."""
    first = month_start(_as_datetime(as_of))
    return Period(add_months(first, -1), first)


def previous_half_year(as_of) -> Period:
    """January-June or July-December, whichever half-year ended last."""
    day = _as_datetime(as_of)
    if day.month <= 6:
        return Period(dt.datetime(day.year - 1, 7, 1), dt.datetime(day.year, 1, 1))
    return Period(dt.datetime(day.year, 1, 1), dt.datetime(day.year, 7, 1))


def trailing_months(as_of, months: int) -> Period:
    """``[as_of - months, as_of)`` by calendar months."""
    day = _as_datetime(as_of)
    return Period(add_months(day, -months), day)


def trailing_days(as_of, days: int) -> Period:
    day = _as_datetime(as_of)
    return Period(day - dt.timedelta(days=days), day)
