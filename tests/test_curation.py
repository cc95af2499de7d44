"""Tool answers, review decisions and similarity suggestions."""

import json
import os

import pytest
from pyspark.sql import functions as F

from rollcall.operators import curation as cu
from rollcall.operators import lookups as lk
from rollcall.sources.tables import Tables

RESPONSES = "response_id bigint, kind string, requested_at timestamp_ntz, text string"
DECISIONS = ("decision_id bigint, kind string, key string, suggested string, response string, "
             "decided_at timestamp_ntz")

# Made-up answers of a suggestion tool, in the shapes it is known to produce.
ANSWERS = [
    '{"Lunch jog": "Run", "TT 10": null}',
    'Two found:```json {"Row*": "Rowing"} ```and no more',
    '```\n[1, 2]\n``` {"Spin": "Bike \\u00e9"}',
    "[" * 100_000,
    'Here you go:\n{"a": "b"}\nThanks',
    "",
    "No matches found.",
    "{'a': 'b'}",
    '{"a": "b",}',
    '{"a": "b"',
    '{"a": "b", "a": "c"}',
    "{}",
    '  {"n": 1, "z": null}  ',
    'Suggested {mapping} below\n{"a": "b"}',
    '{"a": "b"} and {"c": "d"}',
]


def brute_force(text):
    """Brute-force parse in plain Python: first candidate that is one strict JSON object."""
    text = text.strip()
    candidates = [text]
    start = text.find("```")
    if start >= 0:
        end = text.find("```", start + 3)
        if end >= 0:
            block = text[start + 3:end]
            block = block[4:] if block.startswith("json") else block
            candidates.append(block.strip())
    if "{" in text and "}" in text and text.rfind("}") >= text.find("{"):
        candidates.append(text[text.find("{"):text.rfind("}") + 1])
    for c in candidates:
        try:
            value = json.loads(c, parse_constant=lambda x: (_ for _ in ()).throw(ValueError(x)))
        except (ValueError, RecursionError):
            continue
        if isinstance(value, dict):
            return [(k, v if isinstance(v, str) or v is None else json.dumps(v)) for k, v in value.items()]
    return None


def test_parse_matches_brute_force(spark):
    import datetime as dt
    rows = [(i, "name", dt.datetime(2025, 2, 1), t) for i, t in enumerate(ANSWERS)]
    parsed = cu.parse_suggestion_responses(spark.createDataFrame(rows, RESPONSES)).collect()
    for i, text in enumerate(ANSWERS):
        mine = [(r.key, r.value) for r in parsed if r.response_id == i and r.ok]
        rejected = [r for r in parsed if r.response_id == i and not r.ok]
        want = brute_force(text)
        if want is None:
            assert not mine and len(rejected) == 1 and rejected[0].key is None, text
        else:
            assert sorted(mine, key=str) == sorted(want, key=str) and not rejected, text


def test_review_decisions_accept_skip_override(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 2, 1)
    decisions = spark.createDataFrame([
        (1, "name", "n1", "N1", "", t0), (2, "name", "n2", "N2", " s ", t0), (3, "name", "n3", "N3", "Custom Name", t0),
        (4, "name", "n4", "N4", None, t0), (5, "name", "n4", "N4", "S", t0 + dt.timedelta(hours=1)),
        (6, "category", "c1", "Swim", "\t", t0), (7, "category", "c2", "Run", "s", t0),
        (8, "category", "c3", "Run", "Bike", t0)], DECISIONS)
    names = spark.createDataFrame([("n1", "old"), ("keep", "same")], "key string, value string")
    types = spark.createDataFrame([("c2", "Other")], "key string, value string")
    got = {(r.lookup, r.key): r.value for r in cu.apply_review_decisions(decisions, names, types).collect()}
    assert got == {("name_mappings", "n1"): "N1", ("name_mappings", "n2"): "__SKIP__",
                   ("name_mappings", "n3"): "Custom Name", ("name_mappings", "n4"): "__SKIP__",
                   ("name_mappings", "keep"): "same", ("session_types", "c1"): "Swim",
                   ("session_types", "c2"): "Other", ("session_types", "c3"): "Bike"}


@pytest.fixture(scope="module")
def lookups(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return lk.name_lookup(t.name_mappings), lk.type_lookup(t.session_types), lk.canonical_names(t.session_types)


def test_name_suggestions_on_held_out_mappings(spark, lookups):
    names, _, canonical = lookups
    cases = (names.join(canonical.withColumnRenamed("session_name", "value"), "value", "left_semi")
             .where(F.col("key") != F.col("value")))
    suggested = cu.suggest_name_mappings(cases.select(F.col("key").alias("session_name")), canonical)
    rows = cases.join(suggested, cases["key"] == suggested["raw_session_name"]).collect()
    assert len(rows) == cases.count() > 0
    assert sum(r.suggested == r.value for r in rows) / len(rows) >= 0.8
    assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_category_suggestions_on_held_out_mappings(spark, lookups):
    names, types, _ = lookups
    labels = cu.category_labels(types)
    cases = names.join(labels.withColumnRenamed("known", "value"), "value")
    suggested = cu.suggest_categories(cases.select(F.col("key").alias("session_name")).distinct(), types)
    rows = cases.join(suggested, cases["key"] == suggested["session_name"]).select(
        cases["category"].alias("want"), suggested["category"].alias("got")).collect()
    assert rows and sum(r.want == r.got for r in rows) / len(rows) >= 0.8


def test_new_names_are_cleaned(spark):
    canonical = spark.createDataFrame([("Long Run",)], "session_name string")
    unmapped = spark.createDataFrame([("  Winter Social 🎄 (members only)  ",), ("Long Rn",)], "session_name string")
    got = {r.raw_session_name: (r.suggested, r.is_new) for r in cu.suggest_name_mappings(unmapped, canonical).collect()}
    assert got == {"  Winter Social 🎄 (members only)  ": ("Winter Social", True), "Long Rn": ("Long Run", False)}
    assert os.environ.get("TEST_DATA_DIR")


def test_categories_use_short_words_and_every_close_label(spark):
    types = spark.createDataFrame([("TT north", "Bike"), ("TT south", "Bike"), ("abcde", "Swim")], "key string, value string")
    names = spark.createDataFrame([("axcye",), ("Evening TT lap",), ("zzzz",)], "session_name string")
    found = {r.session_name: (r.category, round(r.score, 3)) for r in cu.suggest_categories(names, types).collect()}
    assert found == {"axcye": ("Swim", 0.6), "Evening TT lap": ("Bike", 0.5), "zzzz": ("Other", 0.0)}
