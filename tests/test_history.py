"""Oldest-wins deduplication, merging with saved history and the date cut."""

import datetime as dt

from pyspark.sql import functions as F

from rollcall.operators import history as hist
from rollcall.operators import reshape
from sheets import export_files, sheet_rows, wide_export

OBS = ("team_id bigint, file_id bigint, row_idx int, col_idx int, name string, session_name string, "
       "session_date date, session_day_of_week string, attended bigint, export_month date, source_rank int")
DETAIL = ("team_id bigint, name string, session_name string, session_date date, "
          "session_day_of_week string, attended bigint")
D = dt.date(2024, 1, 10)


def obs(file_id, rank, row, col, name, attended, session="Run", date=D):
    return (1, file_id, row, col, name, session, date, "Wednesday", attended, dt.date(2024, 1, 1), rank)


def test_oldest_export_wins_even_with_zero(spark):
    df = spark.createDataFrame([obs(10, 1, 2, 2, "Alice", 0), obs(9, 0, 5, 2, "Alice", 1),
                                obs(10, 1, 3, 2, "Bob", 1)], OBS)
    kept = {r.name: (r.attended, r.file_id, r.source_rank) for r in hist.dedupe_oldest_wins(df).collect()}
    assert kept == {"Alice": (1, 9, 0), "Bob": (1, 10, 1)}


def test_same_named_columns_on_one_day_keep_the_leftmost(spark):
    df = spark.createDataFrame([obs(1, 0, 2, 3, "Ann", 1), obs(1, 0, 2, 2, "Ann", 0)], OBS)
    assert [r.attended for r in hist.dedupe_oldest_wins(df).collect()] == [0]


def test_saved_keys_take_nothing_from_new_exports(spark):
    """Two teams share a member name; team 5 has a repeated key, whose greatest value counts."""
    may, june = dt.date(2022, 5, 7), dt.date(2022, 6, 4)
    saved = spark.createDataFrame([(5, "Kim", "Lake", may, "Saturday", 0), (5, "Kim", "Lake", may, "Saturday", 2),
                                   (6, "Kim", "Lake", june, "Saturday", 0)], DETAIL)
    new = spark.createDataFrame([(5, "Kim", "Lake", may, "Saturday", 1), (5, "Kim", "Lake", june, "Saturday", 1),
                                 (6, "Kim", "Lake", june, "Saturday", 1), (6, "Kim", "lake", june, "Saturday", 1)],
                                DETAIL)
    once = hist.merge_with_existing(saved, new, "2023-01-01")
    assert sorted((r.team_id, r.session_name, r.session_date.month, r.attended) for r in once.collect()) == [
        (5, "Lake", 5, 2), (5, "Lake", 6, 1), (6, "Lake", 6, 0), (6, "lake", 6, 1)]
    assert sorted(hist.merge_with_existing(once, new, "2023-01-01").collect()) == sorted(once.collect())


def test_sessions_from_the_cutoff_on_are_dropped(spark):
    days = [dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2020, 3, 1)]
    df = spark.createDataFrame([(8, "Lou", "Gym", day, "", 1) for day in days], DETAIL)
    kept = [hist.drop_future_sessions(df, cut).count() for cut in ("2020-02-28", "2020-02-29", "2020-03-02")]
    assert kept == [0, 1, 3]


def test_conflicts_report_the_kept_value(spark):
    df = spark.createDataFrame([obs(2, 1, 2, 2, "Alice", 1), obs(1, 0, 4, 2, "Alice", 0),
                                obs(1, 0, 3, 2, "Bob", 1), obs(2, 1, 3, 2, "Bob", 1)], OBS)
    rows = hist.export_conflicts(df).collect()
    assert [(r.name, r.observations, r.files, r.min_attended, r.max_attended, r.kept_attended) for r in rows] == [
        ("Alice", 2, 2, 0, 1, 0)]


def test_grouping_by_record_moves_no_observations(spark):
    """Observations that were ingested member by member are the same, and grouping or merging them adds no shuffle of them."""
    months = ["jan", "feb", "mar"]
    files = export_files(spark, [(i, 5, f"5/{m}", f"attendance_{m}_24.xlsx", dt.datetime(2024, 4, 1), 1) for i, m in enumerate(months)])
    sheets = sheet_rows(spark, [row for i in range(3) for row in wide_export(
        i, [["Ann", str(i), "x", "1"], ["Bo"], ["Ann", "5"]], ["Name", "2024-01-10", "2024-01-10.1", "2024-01-11"], [None, "Run", "Run*", None])])
    apart, together = (hist.ingest_exports(files, sheets, tasks=n) for n in (None, 3))

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    saved = spark.createDataFrame([(5, "Ann", "Run", D, "Wednesday", 7)], DETAIL)
    combined = hist.combine_exports(together)
    for grouped in (hist.dedupe_oldest_wins(together), hist.export_conflicts(together), combined):
        assert shuffles(grouped) == shuffles(together)
    assert shuffles(hist.merge_with_existing(saved, combined, tasks=3)) == shuffles(combined) + 1
    assert sorted(together.collect()) == sorted(apart.collect()) and together.count() == 27
    assert sorted(combined.collect()) == sorted(hist.combine_exports(apart).collect())


def test_teams_stay_together_unless_one_is_too_large_for_a_task(spark, monkeypatch):
    """Both ways of dealing rows to tasks give the same observations, and counting per session then moves few rows."""
    files = export_files(spark, [(i, i % 2, f"{i % 2}/{i}", f"attendance_{m}_24.xlsx", dt.datetime(2024, 4, 1), 1)
                                 for i, m in enumerate(["jan", "jan", "feb"])])
    sheets = sheet_rows(spark, [row for i in range(3) for row in wide_export(
        i, [["Ann", str(i)], ["Bo", "1"], ["Cy", "2"]], ["Name", "2024-01-10"], [None, "Run"])])
    teams = reshape.member_spread(sheets, files)
    monkeypatch.setattr(reshape, "TEAM_ROWS_PER_TASK", 9)
    members = reshape.member_spread(sheets, files)
    assert (teams["keys"], members["keys"]) == (["team_id"], ["team_id", "name"])
    by_team, by_member = (hist.ingest_exports(files, sheets, **spread) for spread in ({**teams, "tasks": 4}, members))
    assert sorted(by_team.collect()) == sorted(by_member.collect()) and by_team.count() == 9
    places = by_team.select("team_id", F.spark_partition_id().alias("task")).distinct()
    assert places.count() == 2
