"""The year-over-year summary on a small made-up set of sessions."""

import datetime as dt

from rollcall.operators import yoy

FACTS = ("team_id bigint, session_name string, session_date date, session_day_of_week string, "
         "attended bigint, category string")

SESSIONS = [
    ("Pool", "Saturday", "Swim", [("2024-11-02", 10), ("2024-12-07", 18), ("2025-11-01", 10), ("2025-12-06", 20),
                                  ("2025-12-13", 21), ("2025-12-20", 21), ("2025-12-27", 19)]),
    ("Pool", "Wednesday", "Swim", [("2024-12-04", 11), ("2025-10-01", 8), ("2025-12-03", 6)]),
    ("Gym", "Tuesday", "S&C", [("2024-12-03", 5)]),
]


def facts(spark):
    rows = [(7, name, dt.date.fromisoformat(d), day, n, cat) for name, day, cat, dates in SESSIONS for d, n in dates]
    return spark.createDataFrame(rows, FACTS)


def test_worked_example(spark):
    f = facts(spark)
    selected = yoy.select_series(f)
    window = yoy.trailing_months(f, selected, 3)
    means = yoy.yoy_monthly_means(yoy.restrict_to_comparison_months(f, selected, window))
    comparison = yoy.compare_prior_year(yoy.keep_active_series(means, window), window)
    cells = yoy.delta_cells(comparison)
    ordered = yoy.order_report_rows(comparison, selected)
    summary = yoy.yoy_summary(ordered, cells, 3).orderBy("row_order").collect()
    assert [(r.label, r.is_header, r.m1, r.m2, r.m3) for r in summary] == [
        ("── Swim ──", True, "", "", ""),
        ("Pool (Wed)", False, "8.0", "—", "6.0  (-5.0)"),
        ("Pool (Sat)", False, "—", "10.0  (0.0)", "20.2  (+2.2)"),
    ]
    assert [r.month_label for r in window.orderBy("position").collect()] == ["Oct 2025", "Nov 2025", "Dec 2025"]


def test_explicit_selection_drops_unknown_names(spark):
    f = facts(spark)
    picked = yoy.select_series(f, {"Swim": ["Pool", "Nope"], "S&C": []}).collect()
    assert [(r.category, r.session_name) for r in picked] == [("Swim", "Pool")]
