"""Jobs over the name mappings and session types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs import sql_parts as q
from rollcall.jobs.exports import ingest_exports
from rollcall.operators import exports as ex
from rollcall.operators import history as hist
from rollcall.operators import lookups as lk
from rollcall.operators import reshape
from rollcall.operators.summaries import session_summary
from rollcall.settings import checkpointed, new_run_dir
from rollcall.sources.lookup_files import read_lookup_file, write_lookup as write_lookup_file
from rollcall.sources.tables import Tables


def read_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both lookups resolved so that each key has the value of its last line."""
    t = Tables(spark, tables_dir)
    return lk.read_lookups(t.name_mappings, t.session_types)


READ_LOOKUP_SQL = f"""
SELECT 'name_mappings' AS lookup, key, value FROM ({q.NAME_LOOKUP}) a
UNION ALL
SELECT 'session_types' AS lookup, key, value FROM ({q.TYPE_LOOKUP}) b"""


def write_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the resolved name mappings as one sorted file and read it back."""
    lookup = lk.name_lookup(Tables(spark, tables_dir).name_mappings)
    path = os.path.join(new_run_dir(spark, "write-lookup"), "session_name_mappings.csv")
    write_lookup_file(lookup, path)
    return read_lookup_file(spark, path)


WRITE_LOOKUP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY key) AS INTEGER) AS line_no,
       key AS raw_session_name, value AS parsed_session_name
FROM ({q.NAME_LOOKUP}) l"""


def apply_name_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved history with raw session names renamed to canonical ones in one exact pass."""
    t = Tables(spark, tables_dir)
    return lk.apply_name_mappings(t.attendance_history, lk.name_lookup(t.name_mappings))


APPLY_NAME_MAPPINGS_SQL = f"SELECT * FROM ({q.MAPPED_HISTORY}) t"


def attach_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session summary of the saved history with each row's category."""
    t = Tables(spark, tables_dir)
    return lk.attach_category(session_summary(t.attendance_history), lk.type_lookup(t.session_types))


ATTACH_CATEGORY_SQL = f"""
SELECT s.*, CASE WHEN t.value IS NULL OR t.value IN ('', 'NA') THEN 'Other' ELSE t.value END AS category
FROM (SELECT team_id, session_name, session_date, session_day_of_week,
             CAST(sum(attended) AS BIGINT) AS attended
      FROM attendance_history GROUP BY ALL) s
LEFT JOIN ({q.TYPE_LOOKUP}) t ON s.session_name = t.key"""


def canonical_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical session names."""
    return lk.canonical_names(Tables(spark, tables_dir).session_types)


CANONICAL_NAMES_SQL = "SELECT DISTINCT session_name FROM session_types WHERE session_name IS NOT NULL"


def unmapped_detail(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Detail with raw names: freshly combined exports plus saved history."""
    t = Tables(spark, tables_dir)
    combined = hist.combine_exports(ingest_exports(spark, tables_dir), as_of)
    return combined.unionByName(t.attendance_history)


def detail_session_names(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct raw session names of the combined exports and the saved history."""
    t = Tables(spark, tables_dir)
    sessions = checkpointed(reshape.session_lists(t.sheet_rows))
    files = ex.loadable_files(ex.validate_exports(t.export_files, sessions), ex.catalog_exports(t.export_files))
    combined = hist.combined_session_names(t.sheet_rows, sessions, files, as_of)
    return combined.unionByName(t.attendance_history.select("session_name")).distinct()


def find_unmapped_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session names with neither a mapping nor a canonical entry."""
    t = Tables(spark, tables_dir)
    return lk.find_unmapped_names(unmapped_detail(spark, tables_dir), t.name_mappings,
                                  lk.canonical_names(t.session_types))


_UNMAPPED_DETAIL = f"SELECT * FROM ({q.COMBINED}) c UNION ALL SELECT * FROM attendance_history"

FIND_UNMAPPED_NAMES_SQL = f"""
SELECT session_name, count(DISTINCT team_id) AS teams, count(*) AS rows
FROM ({_UNMAPPED_DETAIL}) d
WHERE session_name NOT IN (SELECT raw_session_name FROM name_mappings WHERE raw_session_name IS NOT NULL)
  AND session_name NOT IN (SELECT session_name FROM session_types WHERE session_name IS NOT NULL)
GROUP BY session_name"""


def find_uncategorized_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped session names that still lack a category and were not skipped."""
    t = Tables(spark, tables_dir)
    lookup = lk.name_lookup(t.name_mappings)
    mapped = lk.apply_name_mappings(detail_session_names(spark, tables_dir), lookup)
    return lk.find_uncategorized_names(mapped, lookup, lk.canonical_names(t.session_types))


FIND_UNCATEGORIZED_NAMES_SQL = f"""
SELECT DISTINCT session_name FROM ({q.mapped(_UNMAPPED_DETAIL)}) d
WHERE session_name NOT IN (SELECT session_name FROM session_types WHERE session_name IS NOT NULL)
  AND session_name NOT IN (SELECT key FROM ({q.NAME_LOOKUP}) l WHERE value = '__SKIP__')"""


def lookup_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys listed on more than one line, with the winning value."""
    t = Tables(spark, tables_dir)
    return (lk.lookup_key_conflicts(t.name_mappings, "raw_session_name", "parsed_session_name", lk.NAME_LOOKUP)
            .unionByName(lk.lookup_key_conflicts(t.session_types, "session_name", "category", lk.TYPE_LOOKUP)))


def _conflicts_sql(table: str, key: str, value: str) -> str:
    return f"""
SELECT '{table}' AS lookup, {key} AS key, count(*) AS lines,
       count(DISTINCT coalesce({value}, chr(0))) AS distinct_values,
       min(line_no) AS first_line, max(line_no) AS last_line,
       (array_agg({value} ORDER BY line_no DESC))[1] AS winner
FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2"""


LOOKUP_KEY_CONFLICTS_SQL = (_conflicts_sql("name_mappings", "raw_session_name", "parsed_session_name")
                            + "\nUNION ALL\n" + _conflicts_sql("session_types", "session_name", "category"))


def mapping_chain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mappings whose value is itself mapped, and where repeated renaming ends."""
    return lk.mapping_chains(lk.name_lookup(Tables(spark, tables_dir).name_mappings))


MAPPING_CHAIN_REPORT_SQL = f"""
WITH RECURSIVE m AS (SELECT key, value FROM ({q.ACTIVE_MAPPINGS}) a WHERE key <> value),
walk(raw_session_name, parsed_session_name, final, steps, seen, cycle, done) AS (
  SELECT key, value, value, 1, [key, value], false, false
  FROM m WHERE value IN (SELECT key FROM m)
  UNION ALL
  SELECT w.raw_session_name, w.parsed_session_name, coalesce(n.value, w.final),
         w.steps + CASE WHEN n.value IS NULL THEN 0 ELSE 1 END,
         CASE WHEN n.value IS NULL THEN w.seen ELSE list_append(w.seen, n.value) END,
         n.value IS NOT NULL AND list_contains(w.seen, n.value),
         n.value IS NULL OR list_contains(w.seen, n.value)
  FROM walk w LEFT JOIN m n ON w.final = n.key
  WHERE NOT w.done)
SELECT raw_session_name, parsed_session_name, final, CAST(steps AS INTEGER) AS steps, cycle
FROM walk WHERE done"""
