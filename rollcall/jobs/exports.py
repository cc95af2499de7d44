"""Jobs over landed files and sheet rows: catalog, validation and the melt."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.calendar import day_of_week as weekday_name
from rollcall.functions.cells import coerce_attended as coerce
from rollcall.functions.files import DEFAULT_PREFIX
from rollcall.jobs import sql_parts as q
from rollcall.operators import exports as ex
from rollcall.operators import history as hist
from rollcall.operators import reshape
from rollcall.settings import checkpointed, new_run_dir
from rollcall.sources.tables import Tables


def export_month(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Export month and reason parsed from every landed file name."""
    return ex.export_months(Tables(spark, tables_dir).export_files, prefix)


EXPORT_MONTH_SQL = f"SELECT file_id, file_name, export_month, reason FROM ({q.EXPORT_MONTHS}) t"


def write_report(rows: DataFrame, name: str, reports_dir: str | None) -> None:
    """Write rows for the people who look after the exports, as table ``name`` in ``reports_dir``.

    Without a folder the table goes to a new one under the shared root.
    """
    folder = reports_dir or new_run_dir(rows.sparkSession, "reports")
    rows.write.mode("overwrite").parquet(os.path.join(folder, name))


def catalog_exports(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX,
                    reports_dir: str | None = None) -> DataFrame:
    """Each team's candidate workbooks with export month, oldest-first rank and verdict.

    Writes ``invalid_files``: all invalid names of a team together.
    """
    catalog = checkpointed(ex.catalog_exports(Tables(spark, tables_dir).export_files, prefix))
    write_report(ex.catalog_rejects(catalog), "invalid_files", reports_dir)
    return catalog


CATALOG_EXPORTS_SQL = f"SELECT * FROM ({q.CATALOG}) t"


def validate_exports(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX,
                     reports_dir: str | None = None, sessions: DataFrame | None = None) -> DataFrame:
    """Status of every landed file and whether its team can be loaded.

    Writes ``quarantine``: the rejected teams with all their offending files.
    ``sessions`` are stored session lists of the sheets.
    """
    t = Tables(spark, tables_dir)
    validated = checkpointed(ex.validate_exports(t.export_files, sessions or reshape.session_lists(t.sheet_rows), prefix))
    write_report(ex.quarantined_teams(validated), "quarantine", reports_dir)
    return validated


VALIDATE_EXPORTS_SQL = f"SELECT * FROM ({q.VALIDATED}) t"


def find_new_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's candidates whose names are not yet in its ledger."""
    t = Tables(spark, tables_dir)
    return ex.find_new_exports(t.export_files, t.processed_files)


FIND_NEW_EXPORTS_SQL = f"""
SELECT team_id, file_id, file_name
FROM (SELECT * FROM export_files WHERE {q.IS_CANDIDATE} QUALIFY {q.LATEST}) c
WHERE NOT EXISTS (SELECT 1 FROM processed_files p
                  WHERE p.team_id = c.team_id AND p.file_name = c.file_name)"""


def file_ledger(spark: SparkSession, tables_dir: str, mode: str = "incremental",
                prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Each team's ledger of processed names after an incremental (or full) run."""
    t = Tables(spark, tables_dir)
    validated = ex.validate_exports(t.export_files, reshape.session_lists(t.sheet_rows), prefix)
    catalog = ex.catalog_exports(t.export_files, prefix)
    new = ex.find_new_exports(t.export_files, t.processed_files)
    return ex.file_ledger(t.processed_files, validated, catalog, new, mode)


FILE_LEDGER_SQL = f"""
WITH v AS ({q.VALIDATED}),
     accepted AS (SELECT DISTINCT team_id FROM v WHERE team_accepted),
     new AS ({FIND_NEW_EXPORTS_SQL})
SELECT DISTINCT team_id, file_name FROM processed_files
UNION
SELECT team_id, file_name FROM new WHERE team_id IN (SELECT team_id FROM accepted)"""


def header_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header cell: whether it is a session date-time, and which."""
    return reshape.header_timestamps(Tables(spark, tables_dir).sheet_rows)


HEADER_TIMESTAMP_SQL = f"SELECT * FROM ({q.HEADERS}) t"


def clean_session_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw and normalised session name above every session column."""
    rows = Tables(spark, tables_dir).sheet_rows
    return reshape.session_name_cells(rows, reshape.header_timestamps(rows)).select(
        "file_id", "col_idx", "raw", "session_name")


CLEAN_SESSION_NAME_SQL = f"SELECT file_id, col_idx, raw, session_name FROM ({q.SESSIONS}) t"


def coerce_attended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member cell under a session column, coerced to an attendance count."""
    rows = Tables(spark, tables_dir).sheet_rows
    headers = reshape.header_timestamps(rows)
    per_file = reshape.sessions_per_file(reshape.extract_sessions(rows, headers))
    cells = reshape.attach_sessions(reshape.filter_member_rows(rows), per_file, reshape.expanding_tasks(rows))
    return cells.select("file_id", "row_idx", "col_idx", "cell", coerce(F.col("cell")).alias("attended"))


COERCE_ATTENDED_SQL = f"SELECT file_id, row_idx, col_idx, cell, {q.COERCE} AS attended FROM ({q.ATTACHED}) t"


def day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English weekday of every distinct session date in the headers."""
    headers = reshape.header_timestamps(Tables(spark, tables_dir).sheet_rows)
    dates = headers.where("is_session").select("session_date").distinct()
    return dates.select("session_date", weekday_name(F.col("session_date")).alias("session_day_of_week"))


DAY_OF_WEEK_SQL = f"""
SELECT DISTINCT session_date, dayname(session_date) AS session_day_of_week
FROM ({q.HEADERS}) t WHERE is_session"""


def extract_sessions(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Each export's session columns with cleaned name and date.

    Writes ``without_sessions``: the files that have no session column.
    """
    rows = Tables(spark, tables_dir).sheet_rows
    write_report(reshape.files_without_sessions(rows), "without_sessions", reports_dir)
    return reshape.extract_sessions(rows)


EXTRACT_SESSIONS_SQL = f"SELECT file_id, col_idx, session_name, session_date FROM ({q.SESSIONS}) t"


def filter_member_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member rows of every export sheet."""
    return reshape.filter_member_rows(Tables(spark, tables_dir).sheet_rows)


FILTER_MEMBER_ROWS_SQL = f"SELECT * FROM ({q.MEMBERS}) t"


def attach_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member cell with its session name and date."""
    rows = Tables(spark, tables_dir).sheet_rows
    per_file = reshape.sessions_per_file(reshape.extract_sessions(rows))
    return reshape.attach_sessions(reshape.filter_member_rows(rows), per_file, reshape.expanding_tasks(rows)).select(
        "file_id", "row_idx", "col_idx", "name", "session_name", "session_date", "cell")


ATTACH_SESSIONS_SQL = f"SELECT * FROM ({q.ATTACHED}) t"


def unpivot_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export melted to one tidy row per member and session."""
    return reshape.unpivot_attendance(Tables(spark, tables_dir).sheet_rows)


UNPIVOT_ATTENDANCE_SQL = f"SELECT * FROM ({q.UNPIVOTED}) t"


def ingest_exports(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX,
                   reports_dir: str | None = None, **spread) -> DataFrame:
    """Ranked tidy observations of every accepted team's loadable exports.

    Writes ``quarantine``: the rejected teams with all their offending files.
    ``spread`` (``member_spread``) brings all rows of a team's member together.
    """
    t = Tables(spark, tables_dir)
    sessions = checkpointed(reshape.session_lists(t.sheet_rows))
    files = ex.loadable_files(validate_exports(spark, tables_dir, prefix, reports_dir, sessions),
                              ex.catalog_exports(t.export_files, prefix))
    return hist.ingest_exports(t.export_files, t.sheet_rows, prefix, files, sessions, **spread)


INGEST_EXPORTS_SQL = f"SELECT * FROM ({q.INGESTED}) t"


def member_spread(spark: SparkSession, tables_dir: str) -> dict:
    """How to bring the rows of each member of all landed sheets together."""
    t = Tables(spark, tables_dir)
    return reshape.member_spread(t.sheet_rows, t.export_files)


def dedupe_oldest_wins(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One observation per member, session and date: the oldest export's."""
    return hist.dedupe_oldest_wins(ingest_exports(spark, tables_dir, prefix, **member_spread(spark, tables_dir)))


DEDUPE_OLDEST_WINS_SQL = f"SELECT * FROM ({q.DEDUPED}) t"


def combine_exports(spark: SparkSession, tables_dir: str, as_of=None,
                    prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """All exports of each accepted team as one detail table, oldest export winning."""
    return hist.combine_exports(ingest_exports(spark, tables_dir, prefix, **member_spread(spark, tables_dir)), as_of)


COMBINE_EXPORTS_SQL = f"SELECT * FROM ({q.COMBINED}) t"


def export_conflicts(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Member-session keys whose attendance differs between overlapping exports."""
    return hist.export_conflicts(ingest_exports(spark, tables_dir, prefix, **member_spread(spark, tables_dir)))


EXPORT_CONFLICTS_SQL = f"""
SELECT team_id, name, session_name, session_date,
       count(*) AS observations, count(DISTINCT file_id) AS files,
       min(attended) AS min_attended, max(attended) AS max_attended,
       arg_min(attended, (source_rank, col_idx, row_idx)) AS kept_attended
FROM ({q.INGESTED}) i
GROUP BY team_id, name, session_name, session_date
HAVING min(attended) <> max(attended)"""


def export_profile(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Members, sessions, observations, attendance and span of every loaded export."""
    t = Tables(spark, tables_dir)
    sessions = checkpointed(reshape.session_lists(t.sheet_rows))
    validated = ex.validate_exports(t.export_files, sessions, prefix)
    files = ex.loadable_files(validated, ex.catalog_exports(t.export_files, prefix))
    observations = hist.ingest_exports(t.export_files, t.sheet_rows, prefix, files, sessions)
    columns = sessions.join(files.select("file_id"), "file_id").select("file_id", F.inline("sessions"))
    return hist.export_profile(observations, columns, files)


EXPORT_PROFILE_SQL = f"""
WITH l AS ({q.LOADABLE}),
     u AS (SELECT * FROM ({q.UNPIVOTED}) x WHERE file_id IN (SELECT file_id FROM l)),
     s AS (SELECT file_id, count(*) AS session_columns,
                  count(DISTINCT (session_name, session_date)) AS sessions
           FROM ({q.SESSIONS}) y GROUP BY file_id),
     per_name AS (SELECT file_id, name, count(*) AS n FROM u GROUP BY file_id, name),
     a AS (SELECT file_id, count(*) AS rows_total, count(DISTINCT name) AS members,
                  CAST(sum(attended) AS BIGINT) AS attended_total,
                  min(session_date) AS first_session, max(session_date) AS last_session
           FROM u GROUP BY file_id),
     c AS (SELECT file_id, min(n) AS lo, max(n) AS hi FROM per_name GROUP BY file_id)
SELECT l.team_id, l.file_id, l.file_name,
       coalesce(a.rows_total, 0) AS rows_total, coalesce(a.members, 0) AS members,
       CASE WHEN a.members > 0 THEN s.sessions ELSE 0 END AS sessions, coalesce(s.session_columns, 0) AS session_columns,
       coalesce(a.attended_total, 0) AS attended_total, a.first_session, a.last_session,
       (c.lo IS NULL OR (c.lo = s.session_columns AND c.hi = s.session_columns)) AS complete
FROM l LEFT JOIN s USING (file_id) LEFT JOIN a USING (file_id) LEFT JOIN c USING (file_id)"""
