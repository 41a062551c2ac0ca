"""Date and time helpers for ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions.numeric import integer_divide

MICROS_PER_DAY = 86_400_000_000


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def days_interval(days: int) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return F.make_dt_interval(F.lit(days))


def micros_interval(micros: int) -> Column:
    """Return an interval of the given number of microseconds."""
    return F.expr(f"INTERVAL {micros:d} MICROSECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return integer_divide(end - start, micros_interval(1))


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)


def month_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col.cast("date"), "month")


def months_apart(start: Column, end: Column) -> Column:
    """Count the month boundaries crossed, e.g. 1 from 31 January to 1 February."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_starts(start: date, end: date) -> Column:
    """Return an array of the first day of each month from ``start`` to ``end``, inclusive."""
    bounds = [
        F.lit(date(day.year, day.month, 1).isoformat()).cast("date")
        for day in (start, end)
    ]
    return F.sequence(*bounds, F.expr("INTERVAL 1 MONTH"))


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the date dimension attributes used by dashboards."""
    return {
        "month_name": F.date_format(date_col, "MMMM"),
        "month_number": F.month(date_col),
        "calendar_quarter": F.quarter(date_col),
        "calendar_year": F.year(date_col),
    }
