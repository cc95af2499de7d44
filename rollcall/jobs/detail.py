"""Jobs over member-level detail (the saved attendance history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs import sql_parts as q
from rollcall.jobs.exports import combine_exports, member_spread
from rollcall.operators import history as hist
from rollcall.operators import summaries as sm
from rollcall.sources.tables import Tables


def drop_future_sessions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Saved history without sessions dated on or after the cutoff (default: today)."""
    return hist.drop_future_sessions(Tables(spark, tables_dir).attendance_history, as_of)


DROP_FUTURE_SESSIONS_SQL = "SELECT * FROM attendance_history WHERE session_date < current_date"


def merge_with_existing(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Newly combined exports merged into the saved history: saved rows win."""
    t = Tables(spark, tables_dir)
    return hist.merge_with_existing(t.attendance_history, combine_exports(spark, tables_dir, as_of), as_of,
                                    **member_spread(spark, tables_dir))


MERGE_WITH_EXISTING_SQL = f"""
WITH saved AS (SELECT team_id, name, session_name, session_date, session_day_of_week,
                      max(attended) AS attended
               FROM attendance_history GROUP BY ALL),
     new AS ({q.COMBINED})
SELECT * FROM saved WHERE session_date < current_date
UNION ALL
SELECT * FROM new n
WHERE NOT EXISTS (SELECT 1 FROM saved s WHERE s.team_id = n.team_id AND s.name = n.name
                  AND s.session_name = n.session_name AND s.session_date = n.session_date)"""


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count per team, session and date of the saved history."""
    return sm.session_summary(Tables(spark, tables_dir).attendance_history)


SESSION_SUMMARY_SQL = """
SELECT team_id, session_name, session_date, session_day_of_week, CAST(sum(attended) AS BIGINT) AS attended
FROM attendance_history GROUP BY ALL"""


def order_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved history in output order, numbered per team."""
    return sm.order_outputs(Tables(spark, tables_dir).attendance_history)


def attendance_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, sessions, total, span and grid completeness of each team's history."""
    return sm.attendance_profile(Tables(spark, tables_dir).attendance_history)


ATTENDANCE_PROFILE_SQL = """
WITH per_member AS (SELECT team_id, name, count(*) AS n FROM attendance_history GROUP BY ALL),
     m AS (SELECT team_id, sum(n) AS rows_total, count(*) AS members, min(n) AS lo, max(n) AS hi
           FROM per_member GROUP BY ALL),
     s AS (SELECT team_id, count(DISTINCT (session_name, session_date)) AS sessions,
                  CAST(sum(attended) AS BIGINT) AS attended_total,
                  min(session_date) AS first_session, max(session_date) AS last_session
           FROM attendance_history GROUP BY ALL)
SELECT team_id, CAST(rows_total AS BIGINT) AS rows_total, members, sessions, attended_total,
       first_session, last_session, lo AS min_rows_per_member, hi AS max_rows_per_member,
       (lo = sessions AND hi = sessions) AS complete
FROM m JOIN s USING (team_id)"""


def session_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who attended each session, and how many."""
    return sm.session_roster(Tables(spark, tables_dir).attendance_history)


SESSION_ROSTER_SQL = """
SELECT team_id, session_name, session_date, list_sort(list(DISTINCT name)) AS names,
       count(DISTINCT name) AS attendees
FROM attendance_history WHERE attended = 1 GROUP BY ALL"""


def top_attenders(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """Each team's top ``k`` attenders by total attendance."""
    return sm.top_attenders(Tables(spark, tables_dir).attendance_history, k)


TOP_ATTENDERS_SQL = """
SELECT team_id, CAST(rank AS INTEGER) AS rank, name, total FROM (
  SELECT team_id, name, CAST(sum(attended) AS BIGINT) AS total,
         row_number() OVER (PARTITION BY team_id ORDER BY sum(attended) DESC, name) AS rank
  FROM attendance_history GROUP BY team_id, name) t
WHERE rank <= 1"""


def round_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean attendance per series, unrounded and rounded to one place (halves to even)."""
    return sm.series_means(Tables(spark, tables_dir).attendance_history)


ROUND_MEAN_SQL = """
SELECT team_id, session_name, session_day_of_week, avg(attended) AS mean,
       round_even(avg(attended) * 10, 0) / 10 AS rounded
FROM attendance_history GROUP BY ALL"""


def monthly_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and month: members listed and attending, sessions held and total attendance."""
    return sm.monthly_active_members(Tables(spark, tables_dir).attendance_history)


MONTHLY_ACTIVE_MEMBERS_SQL = """
WITH m AS (SELECT team_id, strftime(session_date, '%Y-%m') AS year_month, name,
                  max(attended) AS best, sum(attended) AS total
           FROM attendance_history GROUP BY ALL),
     s AS (SELECT team_id, strftime(session_date, '%Y-%m') AS year_month,
                  count(DISTINCT (session_name, session_date)) AS sessions
           FROM attendance_history GROUP BY ALL)
SELECT team_id, year_month, count(*) AS members_listed, count(*) FILTER (WHERE best >= 1) AS members_attending,
       s.sessions, CAST(sum(total) AS BIGINT) AS attended_total
FROM m JOIN s USING (team_id, year_month)
GROUP BY team_id, year_month, s.sessions"""
