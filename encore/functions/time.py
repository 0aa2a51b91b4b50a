"""UTC event time from epoch milliseconds.

Calendar parts are derived with integer arithmetic on the epoch value and
``date_from_unix_date``, so they are UTC whatever the session time zone is.
Division floors toward the past, also for times before 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_DAY = 86_400_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(col: str | Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, in ``long``."""
    c = _c(col)
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("long")


def epoch_second(ms: str | Column) -> Column:
    """Whole UTC second of an epoch-millisecond time."""
    return floor_div(ms, MS_PER_SECOND)


def event_time(ms: str | Column) -> Column:
    """Epoch milliseconds truncated to the whole second, as a timestamp."""
    return F.timestamp_seconds(epoch_second(ms))


def instant(ms: str | Column) -> Column:
    """Epoch milliseconds as a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_c(ms))


def utc_day(ms: str | Column) -> Column:
    """UTC calendar day of an epoch-millisecond time, as a date."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def calendar_parts(ms: str | Column, parts: tuple[str, ...] = (
        "year", "month", "day", "hour", "minute", "second")) -> dict[str, Column]:
    """UTC calendar parts of an epoch-millisecond time, as ``int`` columns."""
    day = utc_day(ms)
    sec = epoch_second(ms)
    exprs = {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": (F.pmod(sec, F.lit(86_400)) / 3600).cast("int"),
        "minute": (F.pmod(sec, F.lit(3600)) / 60).cast("int"),
        "second": F.pmod(sec, F.lit(60)).cast("int"),
    }
    return {name: exprs[name].cast("int") for name in parts}
