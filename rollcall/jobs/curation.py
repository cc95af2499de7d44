"""Curation jobs: tool answers, review decisions, suggestions and curation rounds.

Rounds never block: they write the suggestions still waiting for a decision
to a pending table, apply the decisions there are, and rewrite the lookup
file sorted by key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.jobs import sql_parts as q
from rollcall.jobs.lookups import detail_session_names
from rollcall.operators import curation as cu
from rollcall.operators import lookups as lk
from rollcall.settings import new_run_dir
from rollcall.sources.lookup_files import (NAME_MAPPING_HEADER, SESSION_TYPE_HEADER, read_lookup_file,
                                           write_lookup)
from rollcall.sources.tables import Tables


def parse_suggestion_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestion rows parsed from every tool answer; rejected answers go to a rejects table."""
    parsed = cu.parse_suggestion_responses(Tables(spark, tables_dir).suggestion_responses)
    path = os.path.join(new_run_dir(spark, "responses"), "parsed")
    parsed.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    stored.where(~F.col("ok")).select("response_id", "kind", "requested_at") \
        .write.mode("errorifexists").parquet(os.path.join(os.path.dirname(path), "rejects"))
    return stored.select("response_id", "kind", "key", "value", "ok")


def apply_review_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both lookups after upserting the reviewer's latest answer per key."""
    t = Tables(spark, tables_dir)
    return cu.apply_review_decisions(t.review_decisions, lk.name_lookup(t.name_mappings),
                                     lk.type_lookup(t.session_types))


_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

_LATEST_DECISIONS = f"""
  SELECT kind, key, suggested,
         CASE WHEN trim(coalesce(response, ''), {_WHITE_SPACE}) = '' THEN 'accept'
              WHEN trim(response, {_WHITE_SPACE}) IN ('s', 'S') THEN 'skip' ELSE 'override' END AS action,
         trim(coalesce(response, ''), {_WHITE_SPACE}) AS answer
  FROM review_decisions
  QUALIFY row_number() OVER (PARTITION BY kind, key ORDER BY decided_at DESC, decision_id DESC) = 1"""

_NAME_CHANGES = f"""
  SELECT key, CASE action WHEN 'accept' THEN suggested WHEN 'override' THEN answer ELSE '__SKIP__' END AS value
  FROM ({_LATEST_DECISIONS}) d WHERE kind = 'name'"""

_TYPE_CHANGES = f"""
  SELECT key, CASE action WHEN 'accept' THEN suggested ELSE answer END AS value
  FROM ({_LATEST_DECISIONS}) d WHERE kind = 'category' AND action <> 'skip'"""

NAMES_AFTER = f"""
  SELECT key, value FROM ({q.NAME_LOOKUP}) l WHERE key NOT IN (SELECT key FROM ({_NAME_CHANGES}) c)
  UNION ALL SELECT key, value FROM ({_NAME_CHANGES}) c"""

_TYPES_AFTER = f"""
  SELECT key, value FROM ({q.TYPE_LOOKUP}) l WHERE key NOT IN (SELECT key FROM ({_TYPE_CHANGES}) c)
  UNION ALL SELECT key, value FROM ({_TYPE_CHANGES}) c"""

APPLY_REVIEW_DECISIONS_SQL = f"""
SELECT 'name_mappings' AS lookup, key, value FROM ({NAMES_AFTER}) a
UNION ALL
SELECT 'session_types' AS lookup, key, value FROM ({_TYPES_AFTER}) b"""


def suggest_name_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A canonical name (or a cleaned new name) for each unmapped raw name, queued for review."""
    t = Tables(spark, tables_dir)
    unmapped = lk.unmapped_names(detail_session_names(spark, tables_dir), t.name_mappings,
                                 lk.canonical_names(t.session_types))
    suggestions = cu.suggest_name_mappings(unmapped, lk.canonical_names(t.session_types))
    path = os.path.join(new_run_dir(spark, "name-suggestions"), "pending")
    suggestions.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def suggest_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for each uncategorised session name, queued for review."""
    t = Tables(spark, tables_dir)
    names = lk.name_lookup(t.name_mappings)
    mapped = lk.apply_name_mappings(detail_session_names(spark, tables_dir), names)
    uncategorized = lk.find_uncategorized_names(mapped, names, lk.canonical_names(t.session_types))
    suggestions = cu.suggest_categories(uncategorized, lk.type_lookup(t.session_types))
    path = os.path.join(new_run_dir(spark, "category-suggestions"), "pending")
    suggestions.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def curate_session_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name-curation round: queue tool suggestions, apply decisions, rewrite the mappings file."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "curate-names")
    unmapped = lk.unmapped_names(detail_session_names(spark, tables_dir), t.name_mappings,
                                 lk.canonical_names(t.session_types))
    parsed = cu.parse_suggestion_responses(t.suggestion_responses)
    offered = cu.latest_tool_suggestions(parsed, "name", unmapped)
    cu.pending(offered, t.review_decisions, "name").write.parquet(os.path.join(run, "pending"))
    after = cu.apply_review_decisions(t.review_decisions, lk.name_lookup(t.name_mappings),
                                      lk.type_lookup(t.session_types))
    path = os.path.join(run, "session_name_mappings.csv")
    write_lookup(after.where(F.col("lookup") == lk.NAME_LOOKUP), path, NAME_MAPPING_HEADER)
    return read_lookup_file(spark, path, NAME_MAPPING_HEADER).drop("line_no")


CURATE_SESSION_NAMES_SQL = f"""
SELECT key AS raw_session_name, value AS parsed_session_name FROM ({NAMES_AFTER}) t"""


def curate_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One category-curation round: queue tool suggestions, apply decisions, rewrite session types."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "curate-categories")
    names = lk.name_lookup(t.name_mappings)
    mapped = lk.apply_name_mappings(detail_session_names(spark, tables_dir), names)
    uncategorized = lk.find_uncategorized_names(mapped, names, lk.canonical_names(t.session_types))
    parsed = cu.parse_suggestion_responses(t.suggestion_responses)
    offered = cu.latest_tool_suggestions(parsed, "category", uncategorized)
    cu.pending(offered, t.review_decisions, "category").write.parquet(os.path.join(run, "pending"))
    after = cu.apply_review_decisions(t.review_decisions, names, lk.type_lookup(t.session_types))
    path = os.path.join(run, "session_types.csv")
    write_lookup(after.where(F.col("lookup") == lk.TYPE_LOOKUP), path, SESSION_TYPE_HEADER)
    return read_lookup_file(spark, path, SESSION_TYPE_HEADER).drop("line_no")


CURATE_CATEGORIES_SQL = f"SELECT key AS session_name, value AS category FROM ({_TYPES_AFTER}) t"
