"""Jobs on single members: streaks, retention and spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions.files import DEFAULT_PREFIX
from rollcall.jobs import sql_parts as q
from rollcall.jobs.exports import combine_exports
from rollcall.operators import lookups as lk
from rollcall.operators import members as mb
from rollcall.sources.tables import Tables


def member_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's longest run of attended dates of one series, for recognition lists."""
    t = Tables(spark, tables_dir)
    return mb.member_streaks(lk.apply_name_mappings(t.attendance_history, lk.name_lookup(t.name_mappings)))


MEMBER_STREAKS_SQL = f"""
WITH d AS (SELECT team_id, name, session_name, session_date, dayname(session_date) AS session_day_of_week,
                  max(attended) > 0 AS present
           FROM ({q.MAPPED_HISTORY}) h GROUP BY ALL),
     r AS (SELECT *, count(*) FILTER (WHERE NOT present) OVER (
                  PARTITION BY team_id, name, session_name, session_day_of_week ORDER BY session_date) AS run FROM d)
SELECT team_id, name, session_name, session_day_of_week, count(*) AS streak,
       min(session_date) AS first_date, max(session_date) AS last_date
FROM r WHERE present GROUP BY team_id, name, session_name, session_day_of_week, run
QUALIFY row_number() OVER (PARTITION BY team_id, name
                           ORDER BY count(*) DESC, max(session_date) DESC, session_name) = 1"""


def member_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many members keep attending after the month in which they started, per team."""
    return mb.member_retention(Tables(spark, tables_dir).attendance_history)


MEMBER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT team_id, name, year(session_date) * 12 + month(session_date) - 1 AS m
           FROM attendance_history WHERE attended > 0),
     f AS (SELECT team_id, name, min(m) AS first FROM a GROUP BY ALL),
     c AS (SELECT team_id, first, count(*) AS cohort_size FROM f GROUP BY ALL),
     l AS (SELECT team_id, max(m) AS last FROM a GROUP BY ALL),
     g AS (SELECT team_id, first, cohort_size, unnest(range(last - first + 1)) AS since FROM c JOIN l USING (team_id)),
     n AS (SELECT team_id, first, m - first AS since, count(*) AS n FROM a JOIN f USING (team_id, name) GROUP BY ALL)
SELECT team_id, make_date(first // 12, first % 12 + 1, 1) AS cohort_month, CAST(since AS INTEGER) AS months_since,
       cohort_size, coalesce(n, 0) AS active, coalesce(n, 0) / cohort_size AS retained
FROM g LEFT JOIN n USING (team_id, first, since)"""


def member_spellings(spark: SparkSession, tables_dir: str, as_of=None, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Members recorded under several spellings, in saved history and landed exports together."""
    saved = Tables(spark, tables_dir).attendance_history.select("team_id", "name")
    landed = combine_exports(spark, tables_dir, as_of, prefix).select("team_id", "name")
    return mb.member_spellings(saved.unionByName(landed))
