"""Lookup resolution, exact one-pass renaming, categories and the lookup file format."""

import datetime as dt
import os
import tempfile

from rollcall.operators import lookups as lk
from rollcall.sources.lookup_files import read_lookup_file, write_lookup

MAPPINGS = "line_no int, raw_session_name string, parsed_session_name string"
TYPES = "line_no int, session_name string, category string"
DETAIL = ("team_id bigint, name string, session_name string, session_date date, "
          "session_day_of_week string, attended bigint")
D = dt.date(2024, 1, 10)


def test_last_line_wins_including_null_and_skip(spark):
    lines = spark.createDataFrame([(1, "a", "b"), (2, "a", None), (3, "x", "y"), (4, "x", "__SKIP__"),
                                   (5, None, "z"), (6, " a ", "c")], MAPPINGS)
    got = {r.key: r.value for r in lk.name_lookup(lines).collect()}
    assert got == {"a": None, "x": "__SKIP__", " a ": "c"}


def test_renaming_is_one_exact_pass(spark):
    lookup = lk.name_lookup(spark.createDataFrame(
        [(1, "a", "b"), (2, "b", "c"), (3, "Skip me", "__SKIP__"), (4, "pool", "Pool")], MAPPINGS))
    rows = [(1, "m", n, D, "Wednesday", 1) for n in ["a", "b", "Skip me", "Pool", "POOL", "a"]]
    renamed = [r.session_name for r in lk.apply_name_mappings(spark.createDataFrame(rows, DETAIL), lookup).collect()]
    assert sorted(renamed) == sorted(["b", "c", "Skip me", "Pool", "POOL", "b"])


def test_category_fallbacks(spark):
    types = lk.type_lookup(spark.createDataFrame(
        [(1, "Swim", "Swim"), (2, "Vol", "NA"), (3, "Blank", ""), (4, "Masters", None), (5, "Swim", "Run"),
         (6, "swim", "Other")], TYPES))
    summary = spark.createDataFrame([(1, n, D, "Wednesday", 3) for n in ["Swim", "swim", "Vol", "Blank", "Masters", "New"]],
                                    "team_id bigint, session_name string, session_date date, "
                                    "session_day_of_week string, attended bigint")
    got = {r.session_name: r.category for r in lk.attach_category(summary, types).collect()}
    assert got == {"Swim": "Run", "swim": "Other", "Vol": "Other", "Blank": "Other", "Masters": "Other",
                   "New": "Other"}


def test_chain_report_follows_to_the_end_and_stops_on_cycles(spark):
    lookup = lk.name_lookup(spark.createDataFrame(
        [(1, "a", "b"), (2, "b", "c"), (3, "p", "q"), (4, "q", "p"), (5, "s", "s"), (6, "t", "s")], MAPPINGS))
    got = {r.raw_session_name: (r.final, r.steps, r.cycle) for r in lk.mapping_chains(lookup).collect()}
    assert got == {"a": ("c", 2, False), "p": ("p", 2, True), "q": ("q", 2, True)}


def test_lookup_file_round_trip(spark):
    # Made-up keys with commas, quotes, line breaks, outer spaces and emoji.
    pairs = [("Zebra", "Z"), ("Alpha, B", 'say "hi"'), ("Middle\nline", None), ("  spaced  ", ""),
             ("Émoji 💪", "__SKIP__")]
    lookup = spark.createDataFrame(pairs, "key string, value string")
    path = os.path.join(tempfile.mkdtemp(prefix="lookup-"), "mappings.csv")
    write_lookup(lookup, path)
    raw = open(path, "rb").read()
    assert raw.startswith(b"raw_session_name,parsed_session_name\r\n") and raw.endswith(b"\r\n")
    text = raw.decode("utf-8")
    assert '"Alpha, B","say ""hi"""\r\n' in text and "\r\nZebra,Z\r\n" in text
    assert '"Middle\nline",\r\n' in text and "Émoji 💪,__SKIP__" in text
    back = [(r.line_no, r.raw_session_name, r.parsed_session_name) for r in read_lookup_file(spark, path).collect()]
    expected = sorted(pairs, key=lambda p: p[0].encode())
    assert back == [(i + 1, k, v) for i, (k, v) in enumerate(expected)]
    write_lookup(lookup.limit(1), path)
    assert len(read_lookup_file(spark, path).collect()) == 1


def test_missing_lookup_file_is_empty(spark):
    assert read_lookup_file(spark, os.path.join(tempfile.mkdtemp(), "absent.csv")).count() == 0


def test_session_names_without_the_melt_match_the_combined_detail(spark, tables_dir):
    from rollcall.jobs import lookups as jobs
    short = {r.session_name for r in jobs.detail_session_names(spark, tables_dir).collect()}
    full = {r.session_name for r in jobs.unmapped_detail(spark, tables_dir).select("session_name").distinct().collect()}
    assert short == full and short
