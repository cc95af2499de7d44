"""Report jobs: facts, filters, KPIs, trends, session detail and choices.

Reports take the choices of :func:`filter_facts` as keywords; the two trends
also take series labels per category.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs import sql_parts as q
from rollcall.operators import lookups as lk
from rollcall.operators import reports as rp
from rollcall.settings import new_run_dir
from rollcall.sources.tables import Tables


def report_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of the saved history (mapped names, categories, calendar fields), not stored."""
    t = Tables(spark, tables_dir)
    return rp.build_report_facts(t.attendance_history, lk.name_lookup(t.name_mappings),
                                 lk.type_lookup(t.session_types))


def build_report_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the report facts and store them as a Parquet table that every report reads."""
    path = os.path.join(new_run_dir(spark, "report-facts"), "facts")
    report_facts(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


BUILD_REPORT_FACTS_SQL = f"SELECT * FROM ({q.FACTS}) t"


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar fields of every distinct session date of the saved history."""
    return rp.calendar_columns(Tables(spark, tables_dir).attendance_history)


CALENDAR_COLUMNS_SQL = """
SELECT session_date, CAST(year(session_date) AS INTEGER) AS year, CAST(month(session_date) AS INTEGER) AS month,
       strftime(session_date, '%b') AS month_abbr, strftime(session_date, '%B') AS month_full,
       strftime(session_date, '%Y-%m') AS year_month, strftime(session_date, '%b %Y') AS month_label,
       CAST(year(session_date) * 12 + month(session_date) - 1 AS INTEGER) AS month_idx
FROM (SELECT DISTINCT session_date FROM attendance_history) d"""


def filter_facts(spark: SparkSession, tables_dir: str, categories=None, start=None, end=None,
                 facts: DataFrame | None = None) -> DataFrame:
    """Facts of the chosen categories (default: all but NA and Other) and date range.

    ``facts`` is the stored table of an earlier :func:`build_report_facts`, if there is one.
    """
    return rp.filter_facts(report_facts(spark, tables_dir) if facts is None else facts, categories, start, end)


FILTER_FACTS_SQL = f"SELECT * FROM ({q.FILTERED_FACTS}) t"


def kpis(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Headline figures per team over the default filtered facts."""
    return rp.kpis(filter_facts(spark, tables_dir, **choices))


KPIS_SQL = f"""
SELECT team_id, count(*) AS sessions, CAST(sum(attended) AS BIGINT) AS total_attended,
       sum(attended) / count(*) AS avg_attended, min(session_date) AS first_date, max(session_date) AS last_date
FROM ({q.FILTERED_FACTS}) f GROUP BY team_id"""


def monthly_trend(spark: SparkSession, tables_dir: str, labels=None, **choices) -> DataFrame:
    """Mean attendance per month and session series."""
    facts = filter_facts(spark, tables_dir, **choices)
    return rp.monthly_trend(facts if labels is None else rp.filter_labels(facts, labels))


MONTHLY_TREND_SQL = f"""
SELECT team_id, year_month, session_name, session_day_of_week, category, avg(attended) AS avg_attended,
       session_name || ' (' || session_day_of_week || ')' AS label
FROM ({q.FILTERED_FACTS}) f GROUP BY ALL"""


def yoy_series(spark: SparkSession, tables_dir: str, labels=None, **choices) -> DataFrame:
    """Mean attendance per calendar month, year and series, for year-over-year charts."""
    facts = filter_facts(spark, tables_dir, **choices)
    return rp.yoy_series(facts if labels is None else rp.filter_labels(facts, labels))


YOY_SERIES_SQL = f"""
SELECT team_id, CAST(year AS VARCHAR) AS year, month, strftime(make_date(year, month, 1), '%B') AS month_name,
       session_name, session_day_of_week, category, avg(attended) AS avg_attended,
       session_name || ' (' || session_day_of_week || ')' AS label
FROM ({q.FILTERED_FACTS}) f
GROUP BY team_id, year, month, session_name, session_day_of_week, category"""


def session_detail(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Per series: rounded mean, total, count, max and min, highest total first."""
    return rp.session_detail(filter_facts(spark, tables_dir, **choices))


SESSION_DETAIL_SQL = f"""
SELECT team_id, session_name, category, session_day_of_week,
       round_even(avg(attended) * 10, 0) / 10 AS avg_attended, CAST(sum(attended) AS BIGINT) AS total_attended,
       count(*) AS num_sessions, max(attended) AS max_attended, min(attended) AS min_attended,
       CAST(row_number() OVER (PARTITION BY team_id ORDER BY sum(attended) DESC, session_name, category,
                                session_day_of_week) AS INTEGER) AS rank
FROM ({q.FILTERED_FACTS}) f GROUP BY team_id, session_name, category, session_day_of_week"""


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values a report user can choose from, per team."""
    return rp.dimension_values(report_facts(spark, tables_dir))


DIMENSION_VALUES_SQL = f"""
WITH f AS ({q.FACTS}),
v AS (
  SELECT DISTINCT team_id, 'category' AS kind, NULL::VARCHAR AS category, category AS value FROM f
  UNION SELECT DISTINCT team_id, 'label', NULL, session_name || ' (' || session_day_of_week || ')' FROM f
  UNION SELECT DISTINCT team_id, 'year', NULL, CAST(year AS VARCHAR) FROM f
  UNION SELECT DISTINCT team_id, 'session', category, session_name FROM f
  UNION SELECT team_id, 'first_date', NULL, strftime(min(session_date), '%Y-%m-%d') FROM f GROUP BY team_id
  UNION SELECT team_id, 'last_date', NULL, strftime(max(session_date), '%Y-%m-%d') FROM f GROUP BY team_id)
SELECT team_id, kind, category, value,
       CAST(row_number() OVER (PARTITION BY team_id, kind, category ORDER BY value) AS INTEGER) AS position
FROM v"""


def list_sessions(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Filtered facts newest first, numbered per team."""
    return rp.list_sessions(filter_facts(spark, tables_dir, **choices))


LIST_SESSIONS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY session_date DESC, session_name) AS position
FROM ({q.FILTERED_FACTS}) f"""


def series_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long and short labels of every session series in the mapped history."""
    t = Tables(spark, tables_dir)
    return rp.series_labels(lk.apply_name_mappings(t.attendance_history, lk.name_lookup(t.name_mappings)))


SERIES_LABEL_SQL = f"""
SELECT session_name, session_day_of_week,
       session_name || ' (' || session_day_of_week || ')' AS label,
       session_name || ' (' || substr(session_day_of_week, 1, 3) || ')' AS short_label
FROM (SELECT DISTINCT session_name, session_day_of_week FROM ({q.MAPPED_HISTORY}) d) t"""


def attendance_update(spark: SparkSession, tables_dir: str, month: str | None = None,
                      facts: DataFrame | None = None) -> DataFrame:
    """Monthly update per team: means per series and category, and how they changed."""
    return rp.attendance_update(report_facts(spark, tables_dir) if facts is None else facts, month)


ATTENDANCE_UPDATE_SQL = f"""
WITH f AS (SELECT *, year * 12 + month AS m, max(year * 12 + month) OVER (PARTITION BY team_id) AS now
           FROM ({q.FACTS}) x WHERE category IN ('Swim', 'Bike', 'Run', 'S&C')),
     l AS (SELECT team_id, 'series' AS level, category, session_name, session_day_of_week, attended, now - m AS age FROM f
           UNION ALL SELECT team_id, 'category', category, '', '', attended, now - m FROM f),
     g AS (SELECT team_id, level, category, session_name, session_day_of_week,
                  round_even(avg(attended) FILTER (WHERE age = 0) * 10, 0) / 10 AS current,
                  round_even(avg(attended) FILTER (WHERE age = 1) * 10, 0) / 10 AS last_month,
                  round_even(avg(attended) FILTER (WHERE age = 12) * 10, 0) / 10 AS last_year
           FROM l GROUP BY ALL)
SELECT *, current - last_month AS vs_last_month, current - last_year AS vs_last_year
FROM g WHERE current IS NOT NULL OR last_month IS NOT NULL"""
