"""SQL building blocks shared by the ``*_SQL`` statements of the jobs.

They state the same rules as the DataFrame operators, written over the
landing tables as views, and are combined into complete statements.
"""

# Export file name rule for the default prefix ``attendance_``.
EXPORT_NAME_RE = r"(?i)attendance_([a-z]+)_([0-9]{2})\.xlsx$"

# Months accepted in file names.
MONTH_CASE = """CASE lower(regexp_extract(file_name, '{re}', 1))
      WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
      WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8
      WHEN 'sep' THEN 9 WHEN 'sept' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11
      WHEN 'dec' THEN 12 END""".format(re=EXPORT_NAME_RE)

PARSED_FILES = f"""
  SELECT file_id, team_id, path, file_name, landed_at,
         regexp_matches(file_name, '{EXPORT_NAME_RE}') AS matched,
         {MONTH_CASE} AS mon,
         TRY_CAST(regexp_extract(file_name, '{EXPORT_NAME_RE}', 2) AS INTEGER) AS yy
  FROM export_files"""

EXPORT_MONTHS = f"""
  SELECT file_id, team_id, path, file_name, landed_at,
         CASE WHEN matched AND mon IS NOT NULL THEN make_date(2000 + yy, mon, 1) END AS export_month,
         CASE WHEN NOT matched THEN 'bad_name' WHEN mon IS NULL THEN 'bad_month' ELSE 'ok' END AS reason
  FROM ({PARSED_FILES}) p"""

IS_CANDIDATE = "(ends_with(file_name, '.xlsx') AND NOT starts_with(file_name, '~$'))"

LATEST = """row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1"""

CATALOG = f"""
  SELECT team_id, file_id, file_name, export_month,
         CASE WHEN reason = 'ok' THEN CAST(row_number() OVER (
              PARTITION BY team_id, reason = 'ok' ORDER BY export_month, file_name) - 1 AS INTEGER) END
           AS source_rank,
         reason,
         bool_and(reason = 'ok') OVER (PARTITION BY team_id) AS team_ok
  FROM (SELECT * FROM ({EXPORT_MONTHS}) e WHERE {IS_CANDIDATE} QUALIFY {LATEST}) c"""

HEADERS = r"""
  SELECT file_id, col_idx, header,
         ts IS NOT NULL AS is_session, ts AS session_ts, CAST(ts AS DATE) AS session_date
  FROM (
    SELECT file_id, col_idx, header,
           CASE WHEN regexp_matches(base,
                  '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$')
                THEN TRY_CAST(CASE length(base) WHEN 10 THEN base || ' 00:00:00'
                                                WHEN 16 THEN replace(base, 'T', ' ') || ':00'
                                                ELSE replace(base, 'T', ' ') END AS TIMESTAMP) END AS ts
    FROM (
      SELECT file_id, col_idx, header, regexp_replace(header, '\.[0-9]+$', '') AS base
      FROM (SELECT file_id, CAST(unnest(range(len(cells))) AS INTEGER) AS col_idx,
                   unnest(cells) AS header
            FROM sheet_rows WHERE row_idx = 0) h) b) t"""

VALIDATED = f"""
  SELECT team_id, file_id, file_name, status,
         NOT bool_or(status IN ('bad_name', 'bad_month', 'no_sessions')) OVER (PARTITION BY team_id)
           AS team_accepted
  FROM (
    SELECT e.team_id, e.file_id, e.file_name,
           CASE WHEN NOT {IS_CANDIDATE} THEN 'ignored'
                WHEN NOT e.is_latest THEN 'superseded'
                WHEN e.reason <> 'ok' THEN e.reason
                WHEN s.file_id IS NULL THEN 'no_sessions'
                ELSE 'ok' END AS status
    FROM (SELECT *, {LATEST} AS is_latest FROM ({EXPORT_MONTHS}) m) e
    LEFT JOIN (SELECT DISTINCT file_id FROM ({HEADERS}) h WHERE is_session) s USING (file_id)) v"""

SESSIONS = rf"""
  SELECT h.file_id, h.col_idx, h.session_date,
         n.names[h.col_idx + 1] AS raw,
         coalesce(regexp_replace(regexp_replace(regexp_replace(n.names[h.col_idx + 1],
                  '^\s+|\s+$', '', 'g'), '\*+$', ''), '^\s+|\s+$', '', 'g'), 'nan') AS session_name
  FROM ({HEADERS}) h
  LEFT JOIN (SELECT file_id, cells AS names FROM sheet_rows WHERE row_idx = 1) n USING (file_id)
  WHERE h.is_session"""

MEMBERS = """
  SELECT file_id, row_idx, cells[1] AS name, cells
  FROM sheet_rows
  WHERE row_idx >= 2 AND cells[1] IS NOT NULL AND cells[1] <> ''
    AND NOT starts_with(cells[1], '*Attendance')"""

ATTACHED = f"""
  SELECT m.file_id, m.row_idx, s.col_idx, m.name, s.session_name, s.session_date,
         m.cells[s.col_idx + 1] AS cell
  FROM ({MEMBERS}) m JOIN ({SESSIONS}) s USING (file_id)"""

COERCE = r"""coalesce(CASE WHEN regexp_matches(trim(cell),
          '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        THEN TRY_CAST(trunc(TRY_CAST(trim(cell) AS DOUBLE)) AS BIGINT) END, 0)"""

UNPIVOTED = f"""
  SELECT file_id, row_idx, col_idx, name, session_name, session_date,
         dayname(session_date) AS session_day_of_week, {COERCE} AS attended
  FROM ({ATTACHED}) a"""

LOADABLE = f"""
  SELECT c.file_id, c.team_id, c.file_name, c.export_month, c.source_rank
  FROM ({CATALOG}) c JOIN ({VALIDATED}) v USING (file_id)
  WHERE v.status = 'ok' AND v.team_accepted"""

INGESTED = f"""
  SELECT l.team_id, u.file_id, u.row_idx, u.col_idx, u.name, u.session_name, u.session_date,
         u.session_day_of_week, u.attended, l.export_month, l.source_rank
  FROM ({UNPIVOTED}) u JOIN ({LOADABLE}) l USING (file_id)"""

DEDUPED = f"""
  SELECT team_id, name, session_name, session_date, session_day_of_week, attended, file_id, source_rank
  FROM ({INGESTED}) i
  QUALIFY row_number() OVER (PARTITION BY team_id, name, session_name, session_date
                             ORDER BY source_rank, col_idx, row_idx) = 1"""

COMBINED = f"""
  SELECT team_id, name, session_name, session_date, session_day_of_week, attended
  FROM ({DEDUPED}) d WHERE session_date < current_date"""

NAME_LOOKUP = """
  SELECT raw_session_name AS key, parsed_session_name AS value
  FROM name_mappings WHERE raw_session_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raw_session_name ORDER BY line_no DESC) = 1"""

TYPE_LOOKUP = """
  SELECT session_name AS key, category AS value
  FROM session_types WHERE session_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_name ORDER BY line_no DESC) = 1"""

ACTIVE_MAPPINGS = f"""
  SELECT key, value FROM ({NAME_LOOKUP}) l WHERE value IS NOT NULL AND value <> '__SKIP__'"""


def mapped(detail_sql: str, mappings: str = ACTIVE_MAPPINGS) -> str:
    """``detail_sql`` with session names renamed by the active mappings, or by others."""
    return f"""
  SELECT d.team_id, d.name, coalesce(m.value, d.session_name) AS session_name, d.session_date,
         d.session_day_of_week, d.attended
  FROM ({detail_sql}) d LEFT JOIN ({mappings}) m ON d.session_name = m.key"""


MAPPED_HISTORY = mapped("SELECT * FROM attendance_history")

FACTS = f"""
  SELECT s.team_id, s.session_name, s.session_date, s.session_day_of_week, s.attended,
         CASE WHEN t.value IS NULL OR t.value IN ('', 'NA') THEN 'Other' ELSE t.value END AS category,
         CAST(year(s.session_date) AS INTEGER) AS year, CAST(month(s.session_date) AS INTEGER) AS month,
         strftime(s.session_date, '%b') AS month_name, strftime(s.session_date, '%Y-%m') AS year_month
  FROM (SELECT team_id, session_name, session_date, session_day_of_week,
               CAST(sum(attended) AS BIGINT) AS attended
        FROM ({MAPPED_HISTORY}) d GROUP BY ALL) s
  LEFT JOIN ({TYPE_LOOKUP}) t ON s.session_name = t.key"""

FILTERED_FACTS = f"SELECT * FROM ({FACTS}) f WHERE category NOT IN ('NA', 'Other')"
