"""Year-over-year summary: window months, rounded monthly means and deltas.

All steps are joins and aggregations over report facts (one row per
session); the comparison with a year earlier is an equi-join on month
index, not ``lag(12)``, because months can be missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.calendar import month_index, month_label, month_start, weekday_index
from rollcall.functions.labels import delta_cell, direction, round_mean, short_series_label
from rollcall.operators.reports import MAIN_CATEGORIES
from rollcall.settings import bounded_broadcast

# Sort rank of any other category in report order.
OTHER_CATEGORY_RANK = 9
DEFAULT_MONTHS = 6
SERIES = ["team_id", "session_name", "session_day_of_week"]


def select_series(facts: DataFrame, selections: Mapping[str, Sequence[str]] | None = None,
                  categories: Sequence[str] = MAIN_CATEGORIES) -> DataFrame:
    """``(team_id, category, session_name)`` chosen for the summary.

    ``selections`` maps a category to the session names wanted; a category
    without an entry takes every session of that category present for the
    team.  Names absent for the team or of another category are dropped.
    """
    present = (facts.where(F.col("category").isin(list(categories)))
               .select("team_id", "category", "session_name").distinct())
    if not selections:
        return present
    spark = facts.sparkSession
    chosen = [(c, n) for c, names in selections.items() if c in categories for n in names]
    explicit = [c for c in selections if c in categories]
    wanted = spark.createDataFrame(chosen, "category string, session_name string")
    by_default = present.where(~F.col("category").isin(explicit)) if explicit else present
    picked = present.join(F.broadcast(wanted), ["category", "session_name"], "left_semi")
    return by_default.unionByName(picked)


def trailing_months(facts: DataFrame, selected: DataFrame, n: int = DEFAULT_MONTHS) -> DataFrame:
    """Per team: the ``n`` months ending with its latest selected session, oldest first."""
    if not 3 <= n <= 12:
        raise ValueError("the comparison window holds 3 to 12 months")
    chosen = facts.join(selected.select("team_id", "session_name"), ["team_id", "session_name"], "left_semi")
    latest = chosen.groupBy("team_id").agg(F.max("session_date").alias("_latest"))
    last = month_index(F.col("_latest"))
    months = latest.select("team_id", F.posexplode(F.sequence(last - (n - 1), last)).alias("_pos", "month_idx"))
    return months.select(
        "team_id", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("month_idx").cast("int").alias("month_idx"),
        (F.col("month_idx") - 12).cast("int").alias("prior_idx"),
        month_label(month_start(F.col("month_idx"))).alias("month_label"))


def restrict_to_comparison_months(facts: DataFrame, selected: DataFrame, window: DataFrame) -> DataFrame:
    """Selected facts in a window month or the same month a year earlier, with ``month_idx``."""
    months = (window.select("team_id", "month_idx")
              .unionByName(window.select("team_id", F.col("prior_idx").alias("month_idx"))).distinct())
    chosen = facts.join(selected.select("team_id", "session_name"), ["team_id", "session_name"], "left_semi")
    tagged = chosen.select("team_id", "session_name", "session_date", "session_day_of_week",
                           "attended", "category", month_index(F.col("session_date")).alias("month_idx"))
    return tagged.join(bounded_broadcast(months), ["team_id", "month_idx"], "left_semi") \
        .select("team_id", "session_name", "session_date", "session_day_of_week",
                "attended", "category", "month_idx")


def yoy_monthly_means(comparison_facts: DataFrame) -> DataFrame:
    """Rounded mean per (team, month, session, weekday) with year, month and short label."""
    means = comparison_facts.groupBy("team_id", "month_idx", "session_name", "session_day_of_week") \
        .agg(round_mean(F.avg("attended")).alias("avg"))
    return means.select(
        "team_id", "month_idx",
        F.floor(F.col("month_idx") / 12).cast("int").alias("year"),
        (F.col("month_idx") % 12 + 1).cast("int").alias("month"),
        "session_name", "session_day_of_week",
        short_series_label(F.col("session_name"), F.col("session_day_of_week")).alias("label"),
        "avg")


def keep_active_series(means: DataFrame, window: DataFrame) -> DataFrame:
    """Rows of series with at least one row in a window month (prior-year rows stay)."""
    current = means.join(window.select("team_id", "month_idx"), ["team_id", "month_idx"], "left_semi")
    active = current.select(*SERIES).distinct()
    return means.join(active, SERIES, "left_semi")


def compare_prior_year(active_means: DataFrame, window: DataFrame) -> DataFrame:
    """Per active series and window position: current, prior-year and rounded delta."""
    series = active_means.select(*SERIES, "label").distinct()
    grid = series.join(window, "team_id")
    cur = active_means.select(*SERIES, F.col("month_idx").alias("_cm"), F.col("avg").alias("current"))
    pri = active_means.select(*SERIES, F.col("month_idx").alias("_pm"), F.col("avg").alias("prior"))
    out = (grid.join(cur, [grid[c] == cur[c] for c in SERIES] + [grid["month_idx"] == cur["_cm"]], "left")
           .select(grid["*"], cur["current"]))
    out = (out.join(pri, [out[c] == pri[c] for c in SERIES] + [out["prior_idx"] == pri["_pm"]], "left")
           .select(out["*"], pri["prior"]))
    return out.select(
        *SERIES, "label", "position", "month_label", "current", "prior",
        F.when(F.col("current").isNotNull() & F.col("prior").isNotNull(),
               F.col("current") - F.col("prior")).alias("delta"))


def delta_cells(comparison: DataFrame) -> DataFrame:
    """The summary's text for every comparison row, with the change's direction."""
    return comparison.select(
        *SERIES, "position",
        delta_cell(F.col("current"), F.col("prior"), F.col("delta")).alias("cell"),
        direction(F.col("delta")).alias("direction"))


def category_rank(category, order: Sequence[str] = MAIN_CATEGORIES):
    """0 for the first category of ``order`` and so on; any other category ranks 9."""
    pos = F.array_position(F.array(*[F.lit(c) for c in order]), category)
    return F.when(pos > 0, pos - 1).otherwise(F.lit(OTHER_CATEGORY_RANK)).cast("int")


def order_report_rows(comparison: DataFrame, selected: DataFrame) -> DataFrame:
    """Active series in report order: category rank, session name, Monday to Sunday."""
    series = comparison.select(*SERIES, "label").distinct().join(
        selected.select("team_id", "session_name", "category"), ["team_id", "session_name"])
    w = Window.partitionBy("team_id").orderBy(
        category_rank(F.col("category")), F.col("session_name"), weekday_index(F.col("session_day_of_week")))
    return series.select("team_id", F.row_number().over(w).cast("int").alias("row_order"),
                         "category", "session_name", "session_day_of_week", "label")


def mark_category_breaks(ordered: DataFrame) -> DataFrame:
    """Flag the first row of each category block and give it a header text."""
    w = Window.partitionBy("team_id").orderBy("row_order")
    start = (F.col("row_order") == 1) | ~F.lag("category").over(w).eqNullSafe(F.col("category"))
    marked = ordered.withColumn("is_category_start", start)
    return marked.select(
        "team_id", "row_order", "category", "label", "is_category_start",
        F.when(F.col("is_category_start"), F.concat(F.lit("── "), F.col("category"), F.lit(" ──")))
        .alias("header"))


def yoy_summary(ordered: DataFrame, cells: DataFrame, n: int = DEFAULT_MONTHS) -> DataFrame:
    """Summary rows per team: a header before each category block, then its series.

    ``m1``..``mn`` hold the cells of window positions 1 (oldest) to ``n``.
    """
    marked = mark_category_breaks(ordered)
    w = Window.partitionBy("team_id").orderBy("row_order").rowsBetween(Window.unboundedPreceding, 0)
    headers_so_far = F.sum(F.col("is_category_start").cast("int")).over(w)
    placed = marked.join(ordered.select("team_id", "row_order", "session_name", "session_day_of_week"),
                         ["team_id", "row_order"]) \
        .withColumn("_order", (F.col("row_order") + headers_so_far).cast("int"))
    wide = cells.groupBy(*SERIES).agg(
        *[F.max(F.when(F.col("position") == i, F.col("cell"))).alias(f"m{i}") for i in range(1, n + 1)])
    series_rows = placed.join(wide, SERIES, "left").select(
        "team_id", F.col("_order").alias("row_order"), "label", F.lit(False).alias("is_header"),
        *[F.col(f"m{i}") for i in range(1, n + 1)])
    header_rows = placed.where("is_category_start").select(
        "team_id", (F.col("_order") - 1).alias("row_order"), F.col("header").alias("label"),
        F.lit(True).alias("is_header"), *[F.lit("").alias(f"m{i}") for i in range(1, n + 1)])
    return header_rows.unionByName(series_rows)

