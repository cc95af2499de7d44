"""Streaks, retention and spellings on small hand-worked detail."""

import datetime as dt

from rollcall.operators.members import member_retention, member_spellings, member_streaks

DETAIL = "team_id bigint, name string, session_name string, session_date date, attended bigint"


def detail(spark, rows):
    return spark.createDataFrame([(t, n, s, dt.date.fromisoformat(d), a) for t, n, s, d, a in rows], DETAIL)


def test_an_absence_ends_a_streak_but_a_missing_date_does_not(spark):
    rows = [(1, "Ana", "Track", "2024-01-01", 1), (1, "Ana", "Track", "2024-01-08", 0),
            (1, "Ana", "Track", "2024-01-15", 1), (1, "Ana", "Track", "2024-01-29", 2),
            (1, "Ana", "Track", "2024-01-29", 0),  # another row of a date she attended
            (1, "Ana", "Track", "2024-01-30", 1),  # a Tuesday, so another series
            (1, "Ben", "Track", "2024-01-01", 0),
            (2, "Ana", "Yoga", "2024-01-03", 1), (2, "Ana", "Pool", "2024-01-03", 1)]
    got = {(r.team_id, r.name): (r.session_name, r.session_day_of_week, r.streak, str(r.first_date), str(r.last_date))
           for r in member_streaks(detail(spark, rows)).collect()}
    assert got == {(1, "Ana"): ("Track", "Monday", 2, "2024-01-15", "2024-01-29"),
                   (2, "Ana"): ("Pool", "Wednesday", 1, "2024-01-03", "2024-01-03")}


def test_retention_counts_returning_members_and_empty_months(spark):
    rows = [(1, "Ana", "Track", "2023-12-04", 1), (1, "Ana", "Track", "2024-02-05", 1),
            (1, "Ben", "Track", "2023-12-04", 1), (1, "Ben", "Track", "2024-01-08", 0),
            (1, "Cid", "Track", "2024-02-05", 3), (1, "Dot", "Track", "2024-03-04", 0)]
    got = sorted((str(r.cohort_month), r.months_since, r.cohort_size, r.active, r.retained)
                 for r in member_retention(detail(spark, rows)).collect())
    assert got == [("2023-12-01", 0, 2, 2, 1.0), ("2023-12-01", 1, 2, 0, 0.0), ("2023-12-01", 2, 2, 1, 0.5),
                   ("2024-02-01", 0, 1, 1, 1.0)]


def test_spellings_differ_in_typing_only(spark):
    names = [(1, "Zoë Hall"), (1, "Zoë Hall"), (1, "Zoë  hall "), (1, "Zoe Hall"), (2, "zoë hall"),
             (1, "Al"), (1, "al")]
    got = {(r.team_id, r.name): (r.rows, r.spellings, r.preferred)
           for r in member_spellings(spark.createDataFrame(names, "team_id bigint, name string")).collect()}
    assert got == {(1, "Zoë Hall"): (2, 2, "Zoë Hall"), (1, "Zoë  hall "): (1, 2, "Zoë Hall"),
                   (1, "Al"): (1, 2, "Al"), (1, "al"): (1, 2, "Al")}


def test_streaks_move_a_members_rows_once(spark):
    detail = spark.range(8).selectExpr("id % 2 AS team_id", "string(id % 3) AS name", "string(id % 4) AS session_name",
                                       "date_add(DATE'2024-01-01', CAST(id AS INT)) AS session_date", "id % 3 AS attended")
    plan = member_streaks(detail)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
