"""Column expressions on small made-up values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from rollcall.functions.calendar import day_of_week, weekday_index
from rollcall.functions.cells import clean_session_name, coerce_attended, header_timestamp
from rollcall.functions.files import export_month
from rollcall.functions.labels import delta_cell, direction, round_mean, series_label, short_series_label


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_export_month_cases(spark):
    names = ["attendance_jan_25.xlsx", "attendance_JAN_25.xlsx", "attendance_sept_24.xlsx",
             "attendance_sep_24.xlsx", "team_attendance_jan_25.xlsx", "~$attendance_jan_25.xlsx",
             "attendance_jan_2025.xlsx", "Attendance Export (2).xlsx", "notes.txt",
             "attendance_june_24.xlsx", "attendance_xyz_24.xlsx", "attendance_dec_99.XLSX", None]
    got = one_column(spark, names, lambda c: export_month(c))
    assert [(g.export_month, g.reason) for g in got] == [
        (dt.date(2025, 1, 1), "ok"), (dt.date(2025, 1, 1), "ok"), (dt.date(2024, 9, 1), "ok"),
        (dt.date(2024, 9, 1), "ok"), (dt.date(2025, 1, 1), "ok"), (dt.date(2025, 1, 1), "ok"),
        (None, "bad_name"), (None, "bad_name"), (None, "bad_name"),
        (None, "bad_month"), (None, "bad_month"), (dt.date(2099, 12, 1), "ok"), (None, "bad_name")]


def test_header_timestamp_shapes(spark):
    # One trailing ".digits" is the duplicate-column mark and goes before parsing.
    headers = ["2025-04-09 18:45:00", "2025-04-09 18:45:00.1", "2025-04-09T18:45", "2025-04-09",
               "2025-04-09 18:45:00.123456", "2025-04-09 18:45:00.5.1", "Name", "Email", "2025", "2025-04", "2025-02-30",
               "20250409", "2025-W15", " 2025-04-09", "2025-4-9", "42", None, "2025-04-09 24:00"]
    got = one_column(spark, headers, header_timestamp)
    assert got == [dt.datetime(2025, 4, 9, 18, 45), dt.datetime(2025, 4, 9, 18, 45),
                   dt.datetime(2025, 4, 9, 18, 45), dt.datetime(2025, 4, 9),
                   dt.datetime(2025, 4, 9, 18, 45), dt.datetime(2025, 4, 9, 18, 45, 0, 500000)] + [None] * 12


def test_clean_session_name(spark):
    raw = [" A** ", "A * *", "*A*", None, "", "   ", "Session A*", "Café ☕*", " B* "]
    assert one_column(spark, raw, clean_session_name) == [
        "A", "A *", "*A", "nan", "", "", "Session A", "Café ☕", "B"]


def test_long_numbers_with_an_exponent_stay_exact(spark):
    assert one_column(spark, ["9007199254740993e0", "-90071992547409931E-1", "19e-1", "1e30", "1e-40"], coerce_attended) == [
        9007199254740993, -9007199254740993, 1, 0, 0]


def test_coerce_attended(spark):
    cells = ["1.0", "2", "1.9", "-1.9", "x", "1d", "", None, " ", "Y", "0", "1", " 1 ", ".5", "1e1",
             "inf", "nan", "0x1", "+3"]
    assert one_column(spark, cells, coerce_attended) == [
        1, 2, 1, -1, 0, 0, 0, 0, 0, 0, 0, 1, 1, 0, 10, 0, 0, 0, 3]


def test_day_of_week_and_order(spark):
    dates = [dt.date(2024, 3, 9), dt.date(2024, 3, 11), dt.date(2025, 12, 7)]
    assert one_column(spark, dates, day_of_week, "date") == ["Saturday", "Monday", "Sunday"]
    assert one_column(spark, ["Monday", "Sunday", "Funday"], weekday_index) == [1, 7, 8]


def test_round_mean_halves_to_even(spark):
    assert one_column(spark, [20.25, 2.75, 10.0, 0.05, 18.0], round_mean, "double") == [20.2, 2.8, 10.0, 0.0, 18.0]


def test_delta_cells(spark):
    rows = [(20.2, 18.0), (10.0, 10.0), (6.0, 11.0), (8.0, None), (None, 5.0)]
    df = spark.createDataFrame(rows, "c double, p double")
    delta = F.when(F.col("c").isNotNull() & F.col("p").isNotNull(), F.col("c") - F.col("p"))
    got = df.select(delta_cell(F.col("c"), F.col("p"), delta), direction(delta)).collect()
    assert [tuple(r) for r in got] == [("20.2  (+2.2)", "up"), ("10.0  (0.0)", "flat"),
                                       ("6.0  (-5.0)", "down"), ("8.0", None), ("—", None)]


def test_series_labels(spark):
    df = spark.createDataFrame([("Long Run 🏃", "Saturday")], "s string, d string")
    r = df.select(series_label(F.col("s"), F.col("d")), short_series_label(F.col("s"), F.col("d"))).first()
    assert tuple(r) == ("Long Run 🏃 (Saturday)", "Long Run 🏃 (Sat)")


def test_long_numbers_keep_every_digit(spark):
    cells = ["0.99999999999999999999", "9007199254740993", "-12.5", ".7", "25e-1", "+3."]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    found = [r.n for r in df.select("i", coerce_attended(F.col("cell")).alias("n")).orderBy("i").collect()]
    assert found == [0, 9007199254740993, -12, 0, 2, 3]
