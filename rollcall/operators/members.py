"""Members over time: streaks, retention, and names recorded under several spellings.

Rows are first reduced to one per member and session date (or month), so the
steps after that handle at most one row for each date of the calendar.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.calendar import day_of_week, month_index, month_start
from rollcall.schemas import DETAIL_KEY, MEMBER_KEY


def member_streaks(detail: DataFrame) -> DataFrame:
    """Each member's longest run of attended dates of one series (a session on one weekday).

    Only a recorded absence ends a run.  Ties go to the run that ended last,
    then to the first session name.  Members who never attended are left out.
    A member's rows are brought together once, and every later step stays there.
    """
    series = ["team_id", "name", "session_name", "session_day_of_week"]
    rows = detail.select(*DETAIL_KEY, "attended").repartition(*MEMBER_KEY)
    dates = (rows.groupBy(*DETAIL_KEY)
             .agg((F.coalesce(F.max("attended"), F.lit(0)) > 0).alias("_present"))
             .withColumn("session_day_of_week", day_of_week(F.col("session_date"))))
    absences = F.count(F.when(~F.col("_present"), True)).over(Window.partitionBy(*series).orderBy("session_date"))
    runs = (dates.withColumn("_run", absences).where("_present").groupBy(*series, "_run")
            .agg(F.count(F.lit(1)).alias("streak"), F.min("session_date").alias("first_date"),
                 F.max("session_date").alias("last_date")))
    best = runs.groupBy("team_id", "name").agg(F.min(F.struct(
        (-F.col("streak")).alias("_shortness"), (-F.unix_date("last_date")).alias("_age"), "session_name",
        "session_day_of_week", "streak", "first_date", "last_date")).alias("r"))
    return best.select("team_id", "name", *[f"r.{c}" for c in (
        "session_name", "session_day_of_week", "streak", "first_date", "last_date")])


def member_retention(detail: DataFrame) -> DataFrame:
    """Of the members who first attended in a month, how many attend in each later month of their team."""
    months = (detail.where(F.col("attended") > 0).groupBy("team_id", "name")
              .agg(F.collect_set(month_index(F.col("session_date"))).alias("_months"))
              .select("team_id", F.array_min("_months").alias("_first"), F.explode("_months").alias("_month")))
    counts = months.groupBy("team_id", "_first", "_month").agg(F.count(F.lit(1)).alias("_active"))
    last = F.max("_month").over(Window.partitionBy("team_id"))
    cohorts = (counts.withColumn("_last", last).groupBy("team_id", "_first", "_last")
               .agg(F.map_from_entries(F.collect_list(F.struct("_month", "_active"))).alias("_by_month")))
    grid = cohorts.select("team_id", "_first", "_by_month", F.col("_by_month")[F.col("_first")].alias("cohort_size"),
                          F.explode(F.sequence(F.lit(0), F.col("_last") - F.col("_first"))).alias("months_since"))
    active = F.coalesce(F.try_element_at("_by_month", F.col("_first") + F.col("months_since")), F.lit(0))
    return grid.select("team_id", month_start(F.col("_first")).alias("cohort_month"), "months_since", "cohort_size",
                       active.alias("active"), (active / F.col("cohort_size")).alias("retained"))


def plain_name(name: str) -> str:
    """A name without the differences that typing makes: accents' encoding, white space and case."""
    return unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", name).casefold().split()))


def member_spellings(detail: DataFrame) -> DataFrame:
    """Names of a team that differ only in typing, with the most frequent one as the preferred spelling."""

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name, na_action="ignore")

    names = detail.groupBy("team_id", "name").agg(F.count(F.lit(1)).alias("rows"))
    member = Window.partitionBy("team_id", "_plain")
    most = F.min(F.struct((-F.col("rows")).alias("_fewness"), "name")).over(member)
    return (names.where("name is not null").withColumn("_plain", plain("name"))
            .select("team_id", "name", "rows", F.count(F.lit(1)).over(member).alias("spellings"),
                    most["name"].alias("preferred"))
            .where("spellings > 1"))
