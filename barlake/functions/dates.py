"""Column expressions for dates and naive timestamps. All are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.schemas import TIME


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A plain `lit` would apply the Python process's time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast(TIME)


def date_literal(day: date) -> Column:
    """Build a date literal. A plain `lit` fails on years with fewer than four digits."""
    return F.lit(day.isoformat()).cast("date")


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast a naive timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def bar_time() -> Column:
    """Return a provider row's timestamp: `date` for a daily bar, otherwise `datetime`."""
    return F.coalesce("date", "datetime")


def bar_day() -> Column:
    """Return a provider row's calendar date."""
    return bar_time().cast("date")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which is affected by the session time zone and DST."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp_col), to_calendar_date(timestamp_col).cast(TIME)
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before `date_col`."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate `date_col` to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def is_month_end(date_col: str) -> Column:
    """Check whether `date_col` is the last calendar day of its month."""
    return F.col(date_col) == F.last_day(date_col)
