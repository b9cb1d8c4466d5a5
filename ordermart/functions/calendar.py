"""Calendar attributes of a date column (UTC, Gregorian, ISO weeks)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(day: Column) -> dict[str, Column]:
    """The stored calendar's attribute columns for a DATE column.

    ``week`` is the ISO-8601 week number kept beside the calendar year (so
    2024-12-30 is week 1 of 2024); ``day_of_week`` counts Monday as 0;
    month and day names are full English names.
    """
    dow = F.weekday(day)  # Monday = 0 ... Sunday = 6
    return {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "week": F.weekofyear(day),
        "day": F.dayofmonth(day),
        "day_of_week": dow,
        "day_name": F.date_format(day, "EEEE"),
        "is_weekend": dow >= 5,
        "is_holiday": F.lit(False),
    }


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (23:00 to 01:00 is 0)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return (diff / F.lit(86_400_000_000)).cast("long").cast("int")
