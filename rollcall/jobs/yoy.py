"""Year-over-year jobs.

Their keywords are ``n`` (months compared, 6 by default), ``selections``
(session names per category, all by default) and ``facts`` (the stored report
facts, if there are any).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs import sql_parts as q
from rollcall.jobs.reports import report_facts
from rollcall.operators import yoy
from rollcall.settings import checkpointed


class _Yoy:
    """The chain of year-over-year steps over one set of facts, built lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str, n: int = yoy.DEFAULT_MONTHS, selections=None,
                 facts: DataFrame | None = None):
        self.n = n
        # Every step reads the facts; they are stored once (one row per
        # session, far smaller than the member rows they come from).
        self.facts = checkpointed(report_facts(spark, tables_dir)) if facts is None else facts
        self.selected = yoy.select_series(self.facts, selections)
        self.window = yoy.trailing_months(self.facts, self.selected, n)
        self.comparison_facts = yoy.restrict_to_comparison_months(self.facts, self.selected, self.window)
        self.means = yoy.yoy_monthly_means(self.comparison_facts)
        self.active = yoy.keep_active_series(self.means, self.window)
        self.comparison = yoy.compare_prior_year(self.active, self.window)
        self.cells = yoy.delta_cells(self.comparison)
        self.ordered = yoy.order_report_rows(self.comparison, self.selected)


def select_series(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Sessions shown in the year-over-year summary, per team and category."""
    return _Yoy(spark, tables_dir, **choices).selected


_SELECTED = f"""
SELECT DISTINCT team_id, category, session_name FROM ({q.FACTS}) f
WHERE category IN ('Swim', 'Bike', 'Run', 'S&C')"""

SELECT_SERIES_SQL = f"SELECT * FROM ({_SELECTED}) t"


def trailing_months(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Each team's comparison window: six months up to its latest selected session."""
    return _Yoy(spark, tables_dir, **choices).window


_WINDOW = f"""
SELECT team_id, CAST(p AS INTEGER) AS position, CAST(last_idx - 6 + p AS INTEGER) AS month_idx,
       CAST(last_idx - 6 + p - 12 AS INTEGER) AS prior_idx,
       strftime(make_date(CAST(floor((last_idx - 6 + p) / 12) AS INTEGER),
                          CAST((last_idx - 6 + p) % 12 + 1 AS INTEGER), 1), '%b %Y') AS month_label
FROM (SELECT team_id, max(year(session_date) * 12 + month(session_date) - 1) AS last_idx
      FROM ({q.FACTS}) f WHERE (team_id, session_name) IN (SELECT team_id, session_name FROM ({_SELECTED}) s)
      GROUP BY team_id) l, range(1, 7) r(p)"""

TRAILING_MONTHS_SQL = f"SELECT * FROM ({_WINDOW}) t"


def restrict_to_comparison_months(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Selected facts in the window months or a year earlier."""
    return _Yoy(spark, tables_dir, **choices).comparison_facts


_RESTRICTED = f"""
SELECT f.team_id, f.session_name, f.session_date, f.session_day_of_week, f.attended, f.category,
       CAST(year(f.session_date) * 12 + month(f.session_date) - 1 AS INTEGER) AS month_idx
FROM ({q.FACTS}) f
WHERE (f.team_id, f.session_name) IN (SELECT team_id, session_name FROM ({_SELECTED}) s)
  AND ((f.team_id, year(f.session_date) * 12 + month(f.session_date) - 1) IN (SELECT team_id, month_idx FROM ({_WINDOW}) w)
    OR (f.team_id, year(f.session_date) * 12 + month(f.session_date) - 1) IN (SELECT team_id, prior_idx FROM ({_WINDOW}) w))"""

RESTRICT_TO_COMPARISON_MONTHS_SQL = f"SELECT * FROM ({_RESTRICTED}) t"


def yoy_monthly_means(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Rounded mean per series and month for the year-over-year summary."""
    return _Yoy(spark, tables_dir, **choices).means


_MEANS = f"""
SELECT team_id, month_idx, CAST(floor(month_idx / 12) AS INTEGER) AS year,
       CAST(month_idx % 12 + 1 AS INTEGER) AS month, session_name, session_day_of_week,
       session_name || ' (' || substr(session_day_of_week, 1, 3) || ')' AS label,
       round_even(avg(attended) * 10, 0) / 10 AS avg
FROM ({_RESTRICTED}) r GROUP BY team_id, month_idx, session_name, session_day_of_week"""

YOY_MONTHLY_MEANS_SQL = f"SELECT * FROM ({_MEANS}) t"


def keep_active_series(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Monthly means of series that still run in the window."""
    return _Yoy(spark, tables_dir, **choices).active


_ACTIVE = f"""
SELECT m.* FROM ({_MEANS}) m
WHERE (team_id, session_name, session_day_of_week) IN (
  SELECT team_id, session_name, session_day_of_week FROM ({_MEANS}) x
  WHERE (team_id, month_idx) IN (SELECT team_id, month_idx FROM ({_WINDOW}) w))"""

KEEP_ACTIVE_SERIES_SQL = f"SELECT * FROM ({_ACTIVE}) t"


def compare_prior_year(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Current mean, mean a year earlier and their difference per series and month."""
    return _Yoy(spark, tables_dir, **choices).comparison


_COMPARISON = f"""
WITH a AS ({_ACTIVE}), w AS ({_WINDOW}),
     s AS (SELECT DISTINCT team_id, session_name, session_day_of_week, label FROM a)
SELECT s.team_id, s.session_name, s.session_day_of_week, s.label, w.position, w.month_label,
       c.avg AS current, p.avg AS prior, c.avg - p.avg AS delta
FROM s JOIN w USING (team_id)
LEFT JOIN a c ON c.team_id = s.team_id AND c.session_name = s.session_name
             AND c.session_day_of_week = s.session_day_of_week AND c.month_idx = w.month_idx
LEFT JOIN a p ON p.team_id = s.team_id AND p.session_name = s.session_name
             AND p.session_day_of_week = s.session_day_of_week AND p.month_idx = w.prior_idx"""

COMPARE_PRIOR_YEAR_SQL = f"SELECT * FROM ({_COMPARISON}) t"


def delta_cell(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Each year-over-year cell as the summary shows it, with the change's direction."""
    return _Yoy(spark, tables_dir, **choices).cells


_CELLS = f"""
SELECT team_id, session_name, session_day_of_week, position,
       CASE WHEN current IS NULL THEN '—'
            WHEN prior IS NULL THEN printf('%.1f', current)
            ELSE printf('%.1f', current) || '  (' ||
                 CASE WHEN delta > 0 THEN '+' ELSE '' END || printf('%.1f', round_even(delta * 10, 0) / 10) || ')'
       END AS cell,
       CASE WHEN delta IS NULL THEN NULL WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END
         AS direction
FROM ({_COMPARISON}) c"""

DELTA_CELL_SQL = f"SELECT * FROM ({_CELLS}) t"


def order_report_rows(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Active series in report order per team."""
    return _Yoy(spark, tables_dir, **choices).ordered


_ORDERED = f"""
SELECT team_id, CAST(row_number() OVER (PARTITION BY team_id ORDER BY
         CASE category WHEN 'Swim' THEN 0 WHEN 'Bike' THEN 1 WHEN 'Run' THEN 2 WHEN 'S&C' THEN 3 ELSE 9 END,
         session_name, coalesce(list_position(
           ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], session_day_of_week), 8)
       ) AS INTEGER) AS row_order,
       category, session_name, session_day_of_week, label
FROM (SELECT DISTINCT c.team_id, c.session_name, c.session_day_of_week, c.label, s.category
      FROM ({_COMPARISON}) c JOIN ({_SELECTED}) s USING (team_id, session_name)) x"""

ORDER_REPORT_ROWS_SQL = f"SELECT * FROM ({_ORDERED}) t"


def mark_category_breaks(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Where each category block starts in the ordered summary rows."""
    return yoy.mark_category_breaks(_Yoy(spark, tables_dir, **choices).ordered)


_MARKED = f"""
SELECT team_id, row_order, category, label, is_category_start,
       CASE WHEN is_category_start THEN '── ' || category || ' ──' END AS header
FROM (SELECT *, row_order = 1 OR lag(category) OVER (PARTITION BY team_id ORDER BY row_order)
                IS DISTINCT FROM category AS is_category_start
      FROM ({_ORDERED}) o) x"""

MARK_CATEGORY_BREAKS_SQL = f"SELECT * FROM ({_MARKED}) t"


def yoy_summary(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Year-over-year table per team: series by the last six months."""
    y = _Yoy(spark, tables_dir, **choices)
    return yoy.yoy_summary(y.ordered, y.cells, y.n)


YOY_SUMMARY_SQL = f"""
WITH m AS (SELECT *, CAST(row_order + sum(CAST(is_category_start AS INTEGER)) OVER (
                      PARTITION BY team_id ORDER BY row_order) AS INTEGER) AS pos
           FROM ({_MARKED}) x),
     o AS ({_ORDERED}),
     c AS ({_CELLS})
SELECT team_id, pos - 1 AS row_order, header AS label, true AS is_header,
       '' AS m1, '' AS m2, '' AS m3, '' AS m4, '' AS m5, '' AS m6
FROM m WHERE is_category_start
UNION ALL
SELECT m.team_id, m.pos, m.label, false,
       max(CASE WHEN c.position = 1 THEN c.cell END), max(CASE WHEN c.position = 2 THEN c.cell END),
       max(CASE WHEN c.position = 3 THEN c.cell END), max(CASE WHEN c.position = 4 THEN c.cell END),
       max(CASE WHEN c.position = 5 THEN c.cell END), max(CASE WHEN c.position = 6 THEN c.cell END)
FROM m JOIN o USING (team_id, row_order)
LEFT JOIN c ON c.team_id = m.team_id AND c.session_name = o.session_name
           AND c.session_day_of_week = o.session_day_of_week
GROUP BY m.team_id, m.pos, m.label"""
