"""Sheet rows to tidy observations.

A workbook's first sheet arrives as *sheet rows*: ``(file_id, row_idx, cells)``
with row 0 the header (``Name``, filler columns, one date-time per session),
row 1 the session names and later rows the members.  Exports differ in their
columns, so cells stay in an array and one plan covers any number of files.

The melt avoids a join per cell: the session columns of a file (bounded by
the sheet width, at most 16,384 columns in a workbook) are read from its first
two rows into one array per file, joined once to that file's member rows, and
expanded with ``inline`` in the same stage.  The shuffle therefore moves each
member row once instead of once per cell, and a load that stores the arrays
(:func:`session_lists`) reads its sheets twice: the first two rows for
validation and the melt, and the member rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.calendar import day_of_week
from rollcall.functions.cells import (clean_session_name, coerce_attended,
                                      header_timestamp, is_member_name)
from rollcall.schemas import MEMBER_KEY
from rollcall.settings import checkpointed, fits


# Sheet rows that one task expands, and the most of one team that stay together in a task.
ROWS_PER_TASK = 20_000
TEAM_ROWS_PER_TASK = 100_000
PACKED = ("_names", "_dates", "_columns", "_name_numbers")


def expanding_tasks(sheet_rows: DataFrame) -> int:
    """How many tasks should expand these sheets; counting Parquet rows reads only file footers."""
    return sheet_rows.count() // ROWS_PER_TASK + 1


def member_spread(sheet_rows: DataFrame, files: DataFrame) -> dict:
    """How to bring the rows of each member together: the number of ``tasks`` and the ``keys`` that deal rows to them.

    Whole teams go together, because their rows share files and sessions and so
    pack and add up well.  If a team of ``files`` (``file_id, team_id``) is too large for a
    task, members are dealt one by one.
    """
    per_team = (sheet_rows.groupBy("file_id").count().join(files.select("file_id", "team_id"), "file_id")
                .groupBy("team_id").agg(F.sum("count").alias("rows")))
    rows, largest = per_team.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.max("rows"), F.lit(0))).first()
    return {"tasks": rows // ROWS_PER_TASK + 1, "keys": ["team_id"] if largest <= TEAM_ROWS_PER_TASK else MEMBER_KEY}


def header_timestamps(sheet_rows: DataFrame) -> DataFrame:
    """One row per header position: ``(file_id, col_idx, header, is_session, session_ts, session_date)``."""
    cells = (sheet_rows.where(F.col("row_idx") == 0)
             .select("file_id", F.posexplode("cells").alias("col_idx", "header")))
    ts = header_timestamp(F.col("header"))
    return cells.select(
        "file_id", F.col("col_idx").cast("int").alias("col_idx"), "header",
        ts.isNotNull().alias("is_session"),
        ts.alias("session_ts"),
        F.to_date(ts).alias("session_date"))


def session_name_cells(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Raw and cleaned session name above every session column.

    ``raw`` is the row-1 cell at the column, NULL when row 1 is missing or short.
    """
    sessions = headers.where("is_session").select("file_id", "col_idx", "session_date")
    # A name often stands above many columns, so each is cleaned once per file.
    names_row = sheet_rows.where(F.col("row_idx") == 1).select(
        "file_id", F.col("cells").alias("names"), F.array_distinct("cells").alias("texts"))
    names_row = names_row.select("file_id", "names", "texts", F.transform("texts", clean_session_name).alias("cleaned"))
    raw = F.try_element_at(F.col("names"), F.col("col_idx") + 1)
    name = F.try_element_at("cleaned", F.array_position("texts", raw).cast("int"))
    return (sessions.join(names_row, "file_id", "left")
            .select("file_id", "col_idx", "session_date", raw.alias("raw"),
                    F.coalesce(F.when(raw.isNotNull(), name), clean_session_name(F.lit(None).cast("string"))).alias("session_name")))


def extract_sessions(sheet_rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """``(file_id, col_idx, session_name, session_date)`` of every session column."""
    headers = header_timestamps(sheet_rows) if headers is None else headers
    return session_name_cells(sheet_rows, headers).select(
        "file_id", "col_idx", "session_name", "session_date")


def session_lists(sheet_rows: DataFrame) -> DataFrame:
    """One row per file with all its session columns, in one pass over the first two rows of each sheet.

    ``sessions`` holds ``(col_idx, session_name, session_date, session_day_of_week)``
    and is empty, or NULL without a header row, for a file without sessions.
    """
    def session(column):
        name = F.try_element_at("top.names", F.try_element_at("top.numbers", column["col_idx"] + 1))
        return F.struct(
            column["col_idx"].alias("col_idx"),
            F.coalesce(name, clean_session_name(F.lit(None).cast("string"))).alias("session_name"),
            column["session_date"].alias("session_date"),
            day_of_week(column["session_date"]).alias("session_day_of_week"))

    # Headers are parsed where the sheets are read, and each name is cleaned once per file.  Dates, names and
    # their numbers are all that is moved.
    rows = sheet_rows.where(F.col("row_idx") < 2).withColumn(
        "_texts", F.when(F.col("row_idx") == 1, F.array_distinct("cells")))
    numbers = F.transform("cells", lambda cell: F.array_position("_texts", cell).cast("int"))
    parsed = rows.select(
        "file_id",
        F.when(F.col("row_idx") == 0, F.transform("cells", lambda c: F.to_date(header_timestamp(c)))).alias("dates"),
        F.when(F.col("row_idx") == 1, F.struct(F.transform("_texts", clean_session_name).alias("names"),
                                               numbers.alias("numbers"))).alias("top"))
    lists = parsed.groupBy("file_id").agg(F.max("dates").alias("dates"), F.max("top").alias("top"))
    columns = F.filter(F.transform("dates", lambda date, i: F.struct(i.alias("col_idx"), date.alias("session_date"))),
                       lambda c: c["session_date"].isNotNull())
    return lists.select("file_id", F.transform(columns, session).alias("sessions"))


def files_without_sessions(sheet_rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Files whose sheet has rows but no session column (loading them is an error)."""
    headers = header_timestamps(sheet_rows) if headers is None else headers
    with_sessions = headers.where("is_session").select("file_id")
    return (sheet_rows.select("file_id").distinct()
            .join(with_sessions, "file_id", "left_anti"))


def filter_member_rows(sheet_rows: DataFrame, disclaimer_prefix: str = "*Attendance") -> DataFrame:
    """Member rows: row 2 on, a first cell that is set, non-empty and no disclaimer.

    The name is kept exactly as stored (no trimming or normalisation).
    """
    first = F.try_element_at(F.col("cells"), F.lit(1))
    return (sheet_rows.where((F.col("row_idx") >= 2) & is_member_name(first, disclaimer_prefix))
            .select("file_id", "row_idx", first.alias("name"), "cells"))


def sessions_per_file(sessions: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """One row per file with its session columns as an array (bounded by the sheet width).

    ``files``, when given, restricts to those files and adds their other columns
    (team, export month, rank) to the row.
    """
    per_file = sessions.groupBy("file_id").agg(F.collect_list(F.struct(
        "col_idx", "session_name", "session_date",
        day_of_week(F.col("session_date")).alias("session_day_of_week"))).alias("sessions"))
    if files is not None:
        per_file = per_file.join(files, "file_id")
    return per_file


def join_sessions(members: DataFrame, per_file: DataFrame, tasks: int | None) -> DataFrame:
    """Member rows with their file's row of ``per_file``, in ``tasks`` partitions if given.

    Member rows are the large side: they are shuffled by file and never
    broadcast; the per-file session lists (one row per file) are the hash
    table each task builds.  Packed sheets are small for the cells they hold, so
    Spark would leave them all to a few tasks unless it is told a number.
    """
    if tasks:
        members, per_file = (side.repartition(tasks, "file_id") for side in (members, per_file))
    return members.join(per_file.hint("shuffle_hash"), "file_id")


def attach_sessions(members: DataFrame, per_file: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every member cell with its session: ``m * s`` rows per file, filler columns skipped.

    ``cell`` is NULL when the member row is shorter than the session column.
    Extra columns of ``per_file`` are carried along.  ``tasks`` (:func:`expanding_tasks`) share the work.
    """
    extra = [c for c in per_file.columns if c not in ("file_id", "sessions")]
    joined = join_sessions(members, per_file, tasks)
    # The list is expanded as it is and the cell picked afterwards, which Spark compiles into one loop.
    cells = joined.select("file_id", "row_idx", "name", *extra, "cells", F.inline("sessions"))
    return cells.select("file_id", "row_idx", "name", *extra, "col_idx", "session_name", "session_date",
                        "session_day_of_week", F.try_element_at("cells", F.col("col_idx") + 1).alias("cell"))


def packed_sessions(per_file: DataFrame) -> DataFrame:
    """Session lists as arrays of numbers and every session name once, which take a fraction of the room."""
    extra = [c for c in per_file.columns if c != "sessions"]
    # The names are a column of their own first, or they would be collected again for each session.
    return per_file.withColumn("_names", F.array_distinct("sessions.session_name")).select(
        *extra, "_names", F.col("sessions.session_date").alias("_dates"), F.col("sessions.col_idx").alias("_columns"),
        F.transform("sessions.session_name", lambda n: F.array_position("_names", n).cast("int")).alias("_name_numbers"))


def attach_sessions_by_member(members: DataFrame, per_file: DataFrame, tasks: int,
                              keys: Sequence[str] = MEMBER_KEY) -> DataFrame:
    """The rows of :func:`attach_sessions`, with all rows of a team's member in one of ``tasks`` partitions.

    ``per_file`` needs a ``team_id`` and can be packed already.  Member rows are brought together before
    they are expanded, each with its file's :func:`packed_sessions`.  Grouping by team,
    name and more then moves no cells at all.
    ``keys`` deal the rows to the tasks (:func:`member_spread`).
    """
    packed = per_file if "_names" in per_file.columns else packed_sessions(per_file)
    extra = [c for c in packed.columns if c not in ("file_id", *PACKED)]
    rows = join_sessions(members, packed, tasks).repartition(tasks, *keys)
    cells = rows.select("file_id", "row_idx", "name", *extra, "cells", "_names", "_columns", "_name_numbers",
                        F.posexplode("_dates").alias("_at", "session_date"))
    col_idx = F.get("_columns", F.col("_at"))
    return cells.select("file_id", "row_idx", "name", *extra, col_idx.alias("col_idx"),
                        F.try_element_at("_names", F.get("_name_numbers", F.col("_at"))).alias("session_name"),
                        "session_date", day_of_week(F.col("session_date")).alias("session_day_of_week"),
                        F.try_element_at("cells", col_idx + 1).alias("cell"))


def unpivot_attendance(sheet_rows: DataFrame, files: DataFrame | None = None,
                       disclaimer_prefix: str = "*Attendance", sessions: DataFrame | None = None,
                       tasks: int | None = None, keys: Sequence[str] = MEMBER_KEY) -> DataFrame:
    """Tidy rows ``(file_id, row_idx, col_idx, name, session_name, session_date,
    session_day_of_week, attended)`` plus any extra columns of ``files``.

    Blank cells stay as rows with ``attended`` 0; no date cut and no merging
    of repeated members or same-named sessions.  ``sessions`` are the stored
    :func:`session_lists` of these rows, if there are any.  With ``tasks``, all
    rows of a team's member are in one of so many partitions, dealt by ``keys``.
    """
    # Stored, because a plan that also filters the lists would parse all headers again for it.
    per_file = checkpointed(session_lists(sheet_rows)) if sessions is None else sessions
    per_file = per_file.where(F.size("sessions") > 0)
    if tasks:
        per_file = packed_sessions(per_file)
    few = files is not None and fits(files)
    if files is not None:
        per_file = per_file.join(F.broadcast(files) if few else files, "file_id")
    members = filter_member_rows(sheet_rows, disclaimer_prefix)
    if few:
        # Drop rows of files that are not loaded before the shuffle, when the
        # file list is small enough to broadcast.
        members = members.join(F.broadcast(files.select("file_id")), "file_id", "left_semi")
    cells = (attach_sessions_by_member(members, per_file, tasks, keys) if tasks
             else attach_sessions(members, per_file, expanding_tasks(sheet_rows)))
    extra = [c for c in per_file.columns if c not in ("file_id", "sessions", *PACKED)]
    return cells.select(
        "file_id", "row_idx", "col_idx", "name", "session_name", "session_date", "session_day_of_week",
        coerce_attended(F.col("cell")).alias("attended"), *extra)
