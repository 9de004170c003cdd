"""Date truncation and date window filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, current_date, date_add, lit, trunc

from ledgercast.settings import DateWindow


def to_day(time_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(time_col).cast("date")


def week_start(time_col: str) -> Column:
    """Truncate a date or timestamp column to the Monday of its week."""
    return trunc(to_day(time_col), "week")


def month_start(time_col: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return trunc(to_day(time_col), "month")


def in_window(time_col: str, window: DateWindow) -> Column:
    """Check whether a time is in the inclusive date window. The column is not cast, to allow predicate pushdown."""
    last_day = current_date() if window.end is None else lit(window.end)
    return (col(time_col) >= lit(window.start)) & (
        col(time_col) < date_add(last_day, 1)
    )
