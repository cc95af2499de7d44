"""All reports of a dashboard for one set of choices."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs import reports, yoy
from rollcall.jobs import sql_parts as q
from rollcall.operators.yoy import DEFAULT_MONTHS
from rollcall.settings import new_run_dir


def dashboard_reports(spark: SparkSession, tables_dir: str, categories=None, start=None, end=None, labels=None,
                      sessions=None, n: int = DEFAULT_MONTHS, facts: DataFrame | None = None,
                      location: str | None = None) -> DataFrame:
    """Write every report as a Parquet table under ``location`` and return the monthly trend.

    Categories and dates restrict all reports but the year-over-year summary,
    which follows ``sessions`` and ``n`` (months).  ``labels`` restricts the two trends, which
    hold the main categories only.  The place must not hold reports yet.
    """
    location = location or new_run_dir(spark, "dashboard")
    facts = reports.build_report_facts(spark, tables_dir) if facts is None else facts
    chosen = {"categories": categories, "start": start, "end": end, "facts": facts}
    made = {report.__name__: report(spark, tables_dir, **chosen)
            for report in (reports.kpis, reports.session_detail, reports.list_sessions)}
    made |= {report.__name__: report(spark, tables_dir, labels=labels or {}, **chosen)
             for report in (reports.monthly_trend, reports.yoy_series)}
    made["yoy_summary"] = yoy.yoy_summary(spark, tables_dir, n=n, selections=sessions, facts=facts)
    for name, rows in made.items():
        rows.write.mode("errorifexists").parquet(os.path.join(location, name))
    return spark.read.parquet(os.path.join(location, "monthly_trend")).select(
        "team_id", "category", "label", "year_month", "avg_attended")


DASHBOARD_REPORTS_SQL = f"""
SELECT team_id, category, session_name || ' (' || session_day_of_week || ')' AS label, year_month,
       avg(attended) AS avg_attended
FROM ({q.FACTS}) f WHERE category IN ('Swim', 'Bike', 'Run', 'S&C') GROUP BY ALL"""
