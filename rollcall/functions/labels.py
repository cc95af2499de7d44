"""Series labels, rounding and year-over-year cell text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_label(session_name: Column, day_name: Column) -> Column:
    """``Long Run (Saturday)``."""
    return F.concat(session_name, F.lit(" ("), day_name, F.lit(")"))


def short_series_label(session_name: Column, day_name: Column) -> Column:
    """``Long Run (Sat)``."""
    return F.concat(session_name, F.lit(" ("), F.substring(day_name, 1, 3), F.lit(")"))


def round_mean(x: Column) -> Column:
    """One decimal place, exact halves to even: 20.25 gives 20.2, 2.75 gives 2.8.

    ``rint`` rounds the double ``x * 10`` half-to-even; Spark's ``round`` rounds
    halves up and would disagree with the reports.
    """
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def one_decimal(x: Column) -> Column:
    """Text with one decimal of an already rounded value, e.g. ``8.0``."""
    return F.format_string("%.1f", round_mean(x))


def delta_cell(current: Column, prior: Column, delta: Column) -> Column:
    """Year-over-year cell: ``20.2  (+2.2)``, ``8.0`` without prior, ``—`` without current.

    The sign ``+`` appears only for a positive change, so no change shows ``(0.0)``.
    """
    signed = F.when(delta > 0, F.concat(F.lit("+"), one_decimal(delta))).otherwise(one_decimal(delta))
    return (F.when(current.isNull(), F.lit("—"))
            .when(prior.isNull() | delta.isNull(), one_decimal(current))
            .otherwise(F.concat(one_decimal(current), F.lit("  ("), signed, F.lit(")"))))


def direction(delta: Column) -> Column:
    """``up``, ``down`` or ``flat`` by the sign of the change; NULL without one."""
    return (F.when(delta.isNull(), F.lit(None).cast("string"))
            .when(delta > 0, F.lit("up"))
            .when(delta < 0, F.lit("down"))
            .otherwise(F.lit("flat")))
