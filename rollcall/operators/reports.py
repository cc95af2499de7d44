"""Report facts and the reports built on them.

Facts are per-session head counts with category and calendar fields; they
are small compared with member-level detail (one row per session, not per
member and session), so the windows here run over aggregated rows only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.calendar import calendar_fields, month_index
from rollcall.functions.labels import round_mean, series_label, short_series_label
from rollcall.operators.lookups import apply_name_mappings, attach_category
from rollcall.operators.numbering import number_rows
from rollcall.operators.summaries import session_summary

FACT_COLUMNS = ["team_id", "session_name", "session_date", "session_day_of_week", "attended",
                "category", "year", "month", "month_name", "year_month"]
EXCLUDED_BY_DEFAULT = ["NA", "Other"]
# Categories with charts and summaries of their own, in report order.
MAIN_CATEGORIES = ["Swim", "Bike", "Run", "S&C"]


def build_report_facts(detail: DataFrame, name_lookup: DataFrame, type_lookup: DataFrame,
                       mapped: bool = False) -> DataFrame:
    """Session summary of the (mapped) detail with category and calendar fields."""
    renamed = detail if mapped else apply_name_mappings(detail, name_lookup)
    summary = attach_category(session_summary(renamed), type_lookup)
    d = F.col("session_date")
    return summary.select(
        "team_id", "session_name", "session_date", "session_day_of_week", "attended", "category",
        F.year(d).alias("year"), F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"), F.date_format(d, "yyyy-MM").alias("year_month"))


def calendar_columns(dates: DataFrame) -> DataFrame:
    """Calendar fields of each distinct ``session_date``."""
    return dates.select("session_date").distinct().select("session_date", *calendar_fields(F.col("session_date")))


def filter_facts(facts: DataFrame, categories: Sequence[str] | None = None,
                 start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Facts of the chosen categories in an inclusive date range.

    By default every category but ``NA`` and ``Other``; an empty list keeps
    nothing; a range missing either bound is ignored.
    """
    if categories is None:
        keep = ~F.col("category").isin(EXCLUDED_BY_DEFAULT)
    elif len(categories) == 0:
        keep = F.lit(False)
    else:
        keep = F.col("category").isin(list(categories))
    if start is not None and end is not None:
        keep = keep & F.col("session_date").between(F.lit(_date(start)), F.lit(_date(end)))
    return facts.where(keep)


def filter_labels(facts: DataFrame, labels: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Facts of the main categories, each restricted to its chosen series labels.

    A category without labels keeps all its series; a label that it lacks selects nothing.
    """
    keep = F.lit(False)
    for category in MAIN_CATEGORIES:
        chosen = F.col("category") == category
        if labels and labels.get(category):
            chosen &= series_label(F.col("session_name"), F.col("session_day_of_week")).isin(list(labels[category]))
        keep |= chosen
    return facts.where(keep)


def _date(x: dt.date | str) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(x)


def kpis(facts: DataFrame) -> DataFrame:
    """Per team: sessions, total and mean attendance (unrounded), first and last date."""
    return facts.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("attended").cast("long").alias("total_attended"),
        (F.sum("attended") / F.count(F.lit(1))).cast("double").alias("avg_attended"),
        F.min("session_date").alias("first_date"), F.max("session_date").alias("last_date"))


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Mean attendance per month and series; months without a session have no row."""
    keys = ["team_id", "year_month", "session_name", "session_day_of_week", "category"]
    return facts.groupBy(*keys).agg(F.avg("attended").alias("avg_attended")).select(
        *keys, "avg_attended",
        series_label(F.col("session_name"), F.col("session_day_of_week")).alias("label"))


def yoy_series(facts: DataFrame) -> DataFrame:
    """Mean attendance per calendar month and year and series, year as text."""
    keys = ["team_id", "year", "month", "session_name", "session_day_of_week", "category"]
    means = facts.groupBy(*keys).agg(F.avg("attended").alias("avg_attended"))
    return means.select(
        "team_id", F.col("year").cast("string").alias("year"), "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        "session_name", "session_day_of_week", "category", "avg_attended",
        series_label(F.col("session_name"), F.col("session_day_of_week")).alias("label"))


def session_detail(facts: DataFrame) -> DataFrame:
    """Per series: rounded mean, total, count, max and min; ranked by total, highest first."""
    keys = ["team_id", "session_name", "category", "session_day_of_week"]
    stats = facts.groupBy(*keys).agg(
        round_mean(F.avg("attended")).alias("avg_attended"),
        F.sum("attended").cast("long").alias("total_attended"),
        F.count(F.lit(1)).alias("num_sessions"),
        F.max("attended").alias("max_attended"), F.min("attended").alias("min_attended"))
    w = Window.partitionBy("team_id").orderBy(
        F.desc("total_attended"), "session_name", "category", "session_day_of_week")
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def dimension_values(facts: DataFrame) -> DataFrame:
    """Values a report user can pick: categories, labels, years, sessions, date bounds.

    One pass over the facts emits every (kind, value) pair; the distinct values
    and the per-team date bounds are then numbered within their kind.
    """
    none = F.lit(None).cast("string")
    pairs = facts.select("team_id", F.inline(F.array(
        F.struct(F.lit("category").alias("kind"), none.alias("category"), F.col("category").alias("value")),
        F.struct(F.lit("label").alias("kind"), none.alias("category"),
                 series_label(F.col("session_name"), F.col("session_day_of_week")).alias("value")),
        F.struct(F.lit("year").alias("kind"), none.alias("category"),
                 F.col("year").cast("string").alias("value")),
        F.struct(F.lit("session").alias("kind"), F.col("category").alias("category"),
                 F.col("session_name").alias("value")))))
    values = pairs.distinct()
    bounds = facts.groupBy("team_id").agg(F.min("session_date").alias("lo"), F.max("session_date").alias("hi"))
    dates = bounds.select("team_id", F.inline(F.array(
        F.struct(F.lit("first_date").alias("kind"), none.alias("category"),
                 F.date_format("lo", "yyyy-MM-dd").alias("value")),
        F.struct(F.lit("last_date").alias("kind"), none.alias("category"),
                 F.date_format("hi", "yyyy-MM-dd").alias("value")))))
    w = Window.partitionBy("team_id", "kind", "category").orderBy("value")
    return values.unionByName(dates).withColumn("position", F.row_number().over(w).cast("int"))


def list_sessions(facts: DataFrame) -> DataFrame:
    """Facts newest first, numbered per team (date descending, then name)."""
    return number_rows(facts.select(*FACT_COLUMNS), ["team_id"], [("session_date", False)],
                       [F.col("session_name").asc()], "position")


def series_labels(mapped_detail: DataFrame) -> DataFrame:
    """Long and short labels of every distinct (session, weekday)."""
    pairs = mapped_detail.select("session_name", "session_day_of_week").distinct()
    return pairs.select(
        "session_name", "session_day_of_week",
        series_label(F.col("session_name"), F.col("session_day_of_week")).alias("label"),
        short_series_label(F.col("session_name"), F.col("session_day_of_week")).alias("short_label"))


def attendance_update(facts: DataFrame, month: str | None = None) -> DataFrame:
    """Mean attendance of a month per series and per category, against the month before and a year earlier.

    ``month`` is ``yyyy-MM``; by default each team gets the month of its
    latest session.  A series that stopped this month still shows.
    """
    facts = facts.where(F.col("category").isin(MAIN_CATEGORIES)).withColumn("_month", month_index(F.col("session_date")))
    if month is None:
        facts = facts.join(facts.groupBy("team_id").agg(F.max("_month").alias("_now")), "team_id")
    else:
        facts = facts.withColumn("_now", month_index(F.to_date(F.lit(f"{month}-01"))))
    age = F.col("_now") - F.col("_month")
    levels = F.inline(F.array(
        F.struct(F.lit("series").alias("level"), "session_name", "session_day_of_week"),
        F.struct(F.lit("category").alias("level"), F.lit("").alias("session_name"),
                 F.lit("").alias("session_day_of_week"))))
    means = (facts.where(age.isin(0, 1, 12)).select("team_id", "category", "attended", age.alias("_age"), levels)
             .groupBy("team_id", "level", "category", "session_name", "session_day_of_week")
             .agg(*[round_mean(F.avg(F.when(F.col("_age") == months, F.col("attended")))).alias(name)
                    for name, months in (("current", 0), ("last_month", 1), ("last_year", 12))]))
    return means.where("current is not null or last_month is not null").withColumns({
        "vs_last_month": F.col("current") - F.col("last_month"), "vs_last_year": F.col("current") - F.col("last_year")})
