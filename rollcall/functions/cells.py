"""Sheet cells: header date-times, session names and attendance counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a text ((?U) makes \s Unicode-aware).
_OUTER_SPACE = "(?U)\\A\\s+|\\s+\\z"
_TRAILING_STARS = "\\*+\\z"
_DUPLICATE_MARK = "\\.[0-9]+\\z"
_HEADER_SHAPE = ("\\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
                 "(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\\.[0-9]{1,6})?)?)?\\z")
_PLAIN_NUMBER = "\\A[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z"


def strip_space(text: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` removes only spaces)."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def header_timestamp(header: Column) -> Column:
    """Session date-time of a header cell, or NULL when the cell is no session.

    One trailing ``.<digits>`` duplicate-column mark is removed first.  The rest
    must be exactly ``yyyy-MM-dd`` optionally followed by ``T`` or a space and
    ``HH:mm``, ``HH:mm:ss`` or ``HH:mm:ss.f`` (1-6 digits), and must name a real
    calendar date and time.  The cast alone is too lenient (it accepts
    ``2025-04``, single-digit fields or surrounding spaces), so the shape is
    checked first; every accepted shape is one the cast reads exactly.
    """
    base = F.when(header.contains("."), F.regexp_replace(header, _DUPLICATE_MARK, "")).otherwise(header)
    return F.when(F.coalesce(base.rlike(_HEADER_SHAPE), F.lit(False)), base.try_cast("timestamp_ntz"))


def clean_session_name(raw: Column) -> Column:
    """Trim, drop every trailing ``*``, trim again; a missing name becomes ``nan``."""
    once = F.regexp_replace(strip_space(raw), _TRAILING_STARS, "")
    return F.coalesce(strip_space(once), F.lit("nan"))


def coerce_attended(cell: Column) -> Column:
    """Attendance count of a cell: plain decimal numbers truncated toward zero, else 0.

    ``1``, ``1.0`` and ``1.9`` give 1, ``2`` gives 2, ``-1.9`` gives -1; blanks,
    ``x``, ``1d``, ``inf``, ``nan`` and hexadecimal give 0.  The pattern guard
    matters because Spark's cast accepts ``1d`` and ``1f``.  Without an exponent
    the digits before the point are the answer, and with one the number is read
    as a decimal, so long numbers stay exact.  The usual cells
    (``1``, ``0``, empty, NULL) are answered before any pattern is tried.
    """
    text = strip_space(cell)
    number = F.when(F.coalesce(text.rlike(_PLAIN_NUMBER), F.lit(False)), text)
    whole = F.when(text.rlike("[eE]"), number.try_cast("decimal(38,18)").try_cast("bigint")).otherwise(
        F.regexp_extract(number, r"^([+-]?[0-9]*)", 1).try_cast("bigint"))
    general = F.coalesce(whole, F.lit(0).cast("bigint"))
    return (F.when(cell.isNull() | (cell == F.lit("")), F.lit(0).cast("bigint"))
            .when(cell == F.lit("1"), F.lit(1).cast("bigint"))
            .when(cell == F.lit("0"), F.lit(0).cast("bigint"))
            .otherwise(general))


def is_member_name(first_cell: Column, disclaimer_prefix: str = "*Attendance") -> Column:
    """A member row starts with a non-empty name that is no disclaimer footer."""
    return (first_cell.isNotNull() & (first_cell != F.lit(""))
            & ~first_cell.startswith(disclaimer_prefix))
