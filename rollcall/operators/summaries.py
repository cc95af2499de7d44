"""Aggregates over member-level detail: summaries, profiles, rosters, rankings.

Counts that need distinct values are computed in two levels (first per
finer key, then per coarser key) so partial aggregation shrinks the data
before each shuffle; no window runs over all rows of a team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.labels import round_mean
from rollcall.operators.numbering import number_rows
from rollcall.schemas import DETAIL_COLUMNS, SUMMARY_KEY


def session_summary(detail: DataFrame) -> DataFrame:
    """Head count per session and date; every row counts and unattended sessions stay as 0."""
    return detail.groupBy(*SUMMARY_KEY).agg(F.sum("attended").cast("long").alias("attended"))


def run_stats(detail: DataFrame) -> DataFrame:
    """Per team: detail rows and distinct (session, date) pairs."""
    per_session = detail.groupBy("team_id", "session_name", "session_date").agg(
        F.count(F.lit(1)).alias("_rows"))
    return per_session.groupBy("team_id").agg(
        F.sum("_rows").alias("detail_rows"), F.count(F.lit(1)).alias("sessions"))


def attendance_profile(detail: DataFrame) -> DataFrame:
    """Per team: rows, members, sessions, total, date span and grid completeness."""
    per_member = detail.groupBy("team_id", "name").agg(F.count(F.lit(1)).alias("_rows"))
    members = per_member.groupBy("team_id").agg(
        F.sum("_rows").alias("rows_total"), F.count(F.lit(1)).alias("members"),
        F.min("_rows").alias("min_rows_per_member"), F.max("_rows").alias("max_rows_per_member"))
    per_session = detail.groupBy("team_id", "session_name", "session_date").agg(
        F.sum("attended").alias("_attended"))
    sessions = per_session.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_attended").cast("long").alias("attended_total"),
        F.min("session_date").alias("first_session"), F.max("session_date").alias("last_session"))
    out = members.join(sessions, "team_id")
    return out.select(
        "team_id", "rows_total", "members", "sessions", "attended_total",
        "first_session", "last_session", "min_rows_per_member", "max_rows_per_member",
        ((F.col("min_rows_per_member") == F.col("sessions"))
         & (F.col("max_rows_per_member") == F.col("sessions"))).alias("complete"))


def session_roster(detail: DataFrame) -> DataFrame:
    """Who attended (``attended = 1``) each session, sorted names and their number."""
    present = (detail.where(F.col("attended") == 1)
               .select("team_id", "session_name", "session_date", "name").distinct())
    return present.groupBy("team_id", "session_name", "session_date").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.count(F.lit(1)).alias("attendees"))


def top_attenders(detail: DataFrame, k: int = 1) -> DataFrame:
    """Each team's ``k`` highest totals; ties go to the first name in binary order.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per team on each side
    of the shuffle (a group limit), so a team with many members is cheap.
    """
    totals = detail.groupBy("team_id", "name").agg(F.sum("attended").cast("long").alias("total"))
    w = Window.partitionBy("team_id").orderBy(F.desc("total"), F.asc("name"))
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("team_id", "rank", "name", "total")


def order_outputs(detail: DataFrame) -> DataFrame:
    """Detail in output order with ``position`` per team: date, session name, then name."""
    return number_rows(detail.select(*DETAIL_COLUMNS), ["team_id"],
                       [("session_date", True), ("session_name", True)],
                       [F.col("name").asc()], "position")


def series_means(detail: DataFrame) -> DataFrame:
    """Mean attendance per (team, session, weekday), unrounded and rounded."""
    means = detail.groupBy("team_id", "session_name", "session_day_of_week").agg(
        F.avg("attended").alias("mean"))
    return means.withColumn("rounded", round_mean(F.col("mean")))


def monthly_active_members(detail: DataFrame) -> DataFrame:
    """Per team and calendar month: members listed, members who attended, sessions, attendance.

    Two levels of aggregation (per member and month, per session and month)
    keep the distinct counts cheap; a month without any row has no row.
    """
    month = F.date_format(F.col("session_date"), "yyyy-MM").alias("year_month")
    per_member = detail.groupBy("team_id", month, "name").agg(
        F.max("attended").alias("_best"), F.sum("attended").alias("_total"))
    members = per_member.groupBy("team_id", "year_month").agg(
        F.count(F.lit(1)).alias("members_listed"),
        F.count(F.when(F.col("_best") >= 1, True)).alias("members_attending"),
        F.sum("_total").cast("long").alias("attended_total"))
    sessions = (detail.select("team_id", month, "session_name", "session_date").distinct()
                .groupBy("team_id", "year_month").agg(F.count(F.lit(1)).alias("sessions")))
    return members.join(sessions, ["team_id", "year_month"]).select(
        "team_id", "year_month", "members_listed", "members_attending", "sessions", "attended_total")
