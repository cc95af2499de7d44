"""Melting made-up sheets: sessions, members, cells and files without sessions."""

import datetime as dt

from pyspark.sql import functions as F

from rollcall.operators import reshape
from rollcall.schemas import SHEET_ROWS
from sheets import wide_export, sheet_rows


def test_every_member_gets_a_row_for_every_session(spark):
    header = ["Name", "Phone", "2023-11-05T07:30:00", "Group", "2023-10-31 19:15:00", "2023-10-31 06:00:00"]
    names = [None, None, " Long ride ** ", None, None, "Track\u00a0*"]
    members = [["Ines", "555", "2", "adults", "x", "1.9"], ["Odd", None, " 1 "]]
    tidy = reshape.unpivot_attendance(sheet_rows(spark, wide_export(7, members, header, names))).collect()
    assert sorted((r.name, r.session_name, r.session_date, r.session_day_of_week, r.attended) for r in tidy) == [
        ("Ines", "Long ride", dt.date(2023, 11, 5), "Sunday", 2),
        ("Ines", "Track", dt.date(2023, 10, 31), "Tuesday", 1),
        ("Ines", "nan", dt.date(2023, 10, 31), "Tuesday", 0),
        ("Odd", "Long ride", dt.date(2023, 11, 5), "Sunday", 1),
        ("Odd", "Track", dt.date(2023, 10, 31), "Tuesday", 0),
        ("Odd", "nan", dt.date(2023, 10, 31), "Tuesday", 0)]


def test_member_rows_keep_names_exactly(spark):
    odd = [["Ana Oak", "1"], ["Ana Oak ", "1"], ["*attendance footer", "1"], ["", "1"], [None, "1"],
           ["Ana Oak", "0"]]
    rows = sheet_rows(spark, wide_export(2, odd, ["Name", "2024-01-10"], [None, "Run"]))
    names = [r.name for r in reshape.filter_member_rows(rows).orderBy("row_idx").collect()]
    assert names == ["Ana Oak", "Ana Oak ", "*attendance footer", "Ana Oak"]


def test_short_rows_and_duplicate_columns(spark):
    header = ["Name", "Email", "2024-01-10 18:00:00", "2024-01-10 18:00:00.1", "2025", "2025-02-30"]
    names = [None, None, "Swim*", "Swim", "x", "y"]
    rows = sheet_rows(spark, wide_export(3, [["Zed"], ["Yan", "y@example.test", "0", "1"]], header, names))
    sessions = reshape.extract_sessions(rows).orderBy("col_idx").collect()
    assert [(s.col_idx, s.session_name) for s in sessions] == [(2, "Swim"), (3, "Swim")]
    tidy = reshape.unpivot_attendance(rows).orderBy("row_idx", "col_idx").collect()
    assert [(r.name, r.col_idx, r.attended) for r in tidy] == [
        ("Zed", 2, 0), ("Zed", 3, 0), ("Yan", 2, 0), ("Yan", 3, 1)]


def test_file_without_sessions_is_reported(spark):
    rows = sheet_rows(spark, wide_export(4, [["A", "1"]], ["Name", "Notes"], [None, None])
                      + wide_export(5, [["B", "1"]], ["Name", "2024-05-01"], [None, "Run"]))
    assert [r.file_id for r in reshape.files_without_sessions(rows).collect()] == [4]
    assert {r.file_id for r in reshape.unpivot_attendance(rows).collect()} == {5}


def test_session_lists_hold_the_same_sessions_and_spare_scans(spark, tmp_path):
    """A melt with stored lists reads only the member rows; made-up sheets with short, missing and blank name rows."""
    sheets = (wide_export(1, [["A", "1", "0"]], ["Name", "2024-01-10", "2024-01-11T10:00"], [None, " Run* "])
              + [(2, 0, ["Name", "2024-02-01"]), (2, 2, ["B", "1"]), (3, 1, [None, "Run"]), (4, 0, ["Name", "Notes"]), (5, 5, ["C"])])
    sheet_rows(spark, sheets).write.parquet(f"{tmp_path}/sheets")
    rows = spark.read.schema(SHEET_ROWS).parquet(f"{tmp_path}/sheets")
    reshape.session_lists(rows).write.parquet(f"{tmp_path}/lists")
    lists = spark.read.parquet(f"{tmp_path}/lists")
    listed = lists.select("file_id", F.inline("sessions")).drop("session_day_of_week")
    assert sorted(listed.collect()) == sorted(reshape.extract_sessions(rows).collect())
    tidy = reshape.unpivot_attendance(rows, sessions=lists)
    assert sorted(tidy.collect()) == sorted(reshape.unpivot_attendance(rows).collect())
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # plans print long folder names in full
    scans = reshape.unpivot_attendance(rows, sessions=lists)._jdf.queryExecution().sparkPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert scans.count(f"{tmp_path}/sheets") == 1


def test_expanding_is_shared_by_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    """Packed sheets are small, but their cells are many: the melt keeps its tasks, however few bytes each one reads."""
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", 4)
    rows = sheet_rows(spark, [row for i in range(8) for row in wide_export(i, [["A", "1"], ["B", "0"]], ["Name", "2024-01-10"], [None, "Run"])])
    tidy = reshape.unpivot_attendance(rows)
    assert tidy.rdd.getNumPartitions() == 9 and tidy.count() == 16


def test_session_lists_move_dates_and_no_header_texts(spark):
    """Headers are parsed and names cleaned before rows are brought together; made-up sheet."""
    sheets = wide_export(1, [["A", "1", "0"]], ["Name", "2024-01-10 18:45:00.1", "2024-01-10T18:45"], [None, " Run* ", None])
    lists = reshape.session_lists(sheet_rows(spark, sheets))
    assert [(s.col_idx, s.session_name, str(s.session_date), s.session_day_of_week) for s in lists.first().sessions] == [
        (1, "Run", "2024-01-10", "Wednesday"), (2, "nan", "2024-01-10", "Wednesday")]
    plan = lists._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan[:plan.index("Aggregate")]


def test_each_session_name_is_cleaned_once_per_sheet(spark):
    """Made-up sheets: names that repeat, are blank, missing or cut off, and a sheet without a name row."""
    days = ["2024-01-10", "2024-01-11T10:00", "2024-01-12.1", "2024-01-13", "2024-01-14"]
    rows = sheet_rows(spark, [(1, 0, ["Name", *days]), (1, 1, [None, " Run* ", "Swim", " Run* ", None]), (2, 0, ["Name", days[0]])])
    named = reshape.session_name_cells(rows, reshape.header_timestamps(rows))
    assert sorted((r.file_id, r.col_idx, r.raw, r.session_name) for r in named.collect()) == [
        (1, 1, " Run* ", "Run"), (1, 2, "Swim", "Swim"), (1, 3, " Run* ", "Run"), (1, 4, None, "nan"), (1, 5, None, "nan"),
        (2, 1, None, "nan")]
    assert "array_distinct" in named._jdf.queryExecution().optimizedPlan().toString()
