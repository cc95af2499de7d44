"""Export file names: candidate test and export month parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PREFIX = "attendance_"

# Month spellings accepted in export file names (lower case), with their number.
MONTH_NUMBERS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6, "jul": 7,
    "aug": 8, "sep": 9, "sept": 9, "oct": 10, "nov": 11, "dec": 12,
}


def quote_regex(text: str) -> str:
    """Java-regex literal for ``text`` (what ``Pattern.quote`` produces)."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def export_name_pattern(prefix: str = DEFAULT_PREFIX) -> str:
    """``<prefix><letters>_<yy>.xlsx`` at the very end, any case, not anchored at the start."""
    return "(?i)" + quote_regex(prefix) + "([a-z]+)_([0-9]{2})\\.xlsx\\z"


def is_candidate(file_name: Column) -> Column:
    """Workbook candidates: a case-sensitive ``.xlsx`` name that is no ``~$`` lock file."""
    return file_name.endswith(".xlsx") & ~file_name.startswith("~$")


def export_month(file_name: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Struct ``(export_month date, reason string)`` parsed from a file name.

    ``reason`` is ``ok``, ``bad_name`` (the pattern does not match) or
    ``bad_month`` (the letters are no known month, e.g. ``june``).
    """
    pattern = export_name_pattern(prefix)
    matched = F.coalesce(file_name.rlike(pattern), F.lit(False))
    letters = F.lower(F.regexp_extract(file_name, pattern, 1))
    year = F.regexp_extract(file_name, pattern, 2)
    months = F.create_map(*[x for k, v in MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    month = F.when(matched, F.try_element_at(months, letters))
    month_start = F.when(
        month.isNotNull(),
        F.make_date(F.lit(2000) + year.cast("int"), month, F.lit(1)))
    reason = (F.when(~matched, F.lit("bad_name"))
              .when(month.isNull(), F.lit("bad_month"))
              .otherwise(F.lit("ok")))
    return F.struct(month_start.alias("export_month"), reason.alias("reason"))
