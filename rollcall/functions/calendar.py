"""Calendar fields of session dates.

Names come from fixed English patterns, so neither the JVM locale nor the
session time zone changes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday order used in reports, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def day_of_week(date: Column) -> Column:
    """Full English weekday name, e.g. ``Saturday`` (``dayname`` gives ``Sat``).

    Taken from a list by number, since formatting a date takes several times as long.
    """
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.weekday(date) + 1)


def weekday_index(day_name: Column) -> Column:
    """1 for Monday to 7 for Sunday; other text sorts last (8)."""
    pos = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), day_name)
    return F.when(pos > 0, pos.cast("int")).otherwise(F.lit(8))


def month_index(date: Column) -> Column:
    """Months since year 0: ``year * 12 + month - 1``; consecutive months differ by 1."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("int")


def month_start(month_idx: Column) -> Column:
    """First day of the month with index ``month_idx``."""
    return F.make_date(F.floor(month_idx / 12).cast("int"),
                       (month_idx % 12 + 1).cast("int"), F.lit(1))


def month_label(date: Column) -> Column:
    """``Mon yyyy``, e.g. ``Dec 2022``."""
    return F.date_format(date, "MMM yyyy")


def calendar_fields(date: Column) -> list[Column]:
    """year, month, month_abbr, month_full, year_month, month_label, month_idx."""
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.date_format(date, "MMM").alias("month_abbr"),
        F.date_format(date, "MMMM").alias("month_full"),
        F.date_format(date, "yyyy-MM").alias("year_month"),
        month_label(date).alias("month_label"),
        month_index(date).alias("month_idx"),
    ]
