"""Observations to detail: ingestion, oldest-wins deduplication, date cut, merge.

The key of a detail row is ``(team_id, name, session_name, session_date)``,
texts compared exactly.  Deduplication and merging are aggregations, not
windows: partial aggregation collapses repeated keys before the shuffle, so a
key repeated across very many exports (or rows) never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.calendar import day_of_week
from rollcall.functions.files import DEFAULT_PREFIX
from rollcall.operators import exports as ex
from rollcall.operators import reshape
from rollcall.schemas import DETAIL_COLUMNS, DETAIL_KEY, MEMBER_KEY
from rollcall.settings import checkpointed

# Order keys pack (source_rank, col_idx, row_idx) into one bigint so that
# "oldest export, then leftmost column, then topmost row" is a numeric
# minimum, which Spark aggregates with a hash aggregate.  The widths follow
# the workbook format's limits: 16,384 columns and 1,048,576 rows.
_COL_BITS = 14
_ROW_BITS = 20
_RANK_LIMIT = 1 << 29


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The cutoff date as a column; ``None`` means the run date."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def observation_order(rank: Column, col_idx: Column, row_idx: Column) -> Column:
    """Bigint that sorts like ``(rank, col_idx, row_idx)``; fails loudly outside the limits."""
    inside = ((rank >= 0) & (rank < _RANK_LIMIT)
              & (col_idx >= 0) & (col_idx < (1 << _COL_BITS))
              & (row_idx >= 0) & (row_idx < (1 << _ROW_BITS)))
    packed = (rank.cast("long") * F.lit(1 << (_COL_BITS + _ROW_BITS))
              + col_idx.cast("long") * F.lit(1 << _ROW_BITS) + row_idx.cast("long"))
    return F.when(inside, packed).otherwise(
        F.raise_error(F.lit("source_rank, col_idx or row_idx outside the supported range")))


def ingest_exports(export_files: DataFrame, sheet_rows: DataFrame,
                   prefix: str = DEFAULT_PREFIX, files: DataFrame | None = None,
                   sessions: DataFrame | None = None, tasks: int | None = None,
                   keys: Sequence[str] = MEMBER_KEY) -> DataFrame:
    """Ranked tidy observations of every loadable file of every accepted team.

    ``files`` (``file_id, team_id, export_month, source_rank``) overrides the
    default choice of loadable files and their ranks, ``sessions`` are stored
    ``reshape.session_lists``.  Without them the lists are stored first, as
    the validation and the melt both need them.  With ``tasks`` and ``keys``
    (``reshape.member_spread``) all rows of a team's member are in one of so many
    partitions, so that the steps which group by record move no observations.
    """
    if sessions is None:
        sessions = checkpointed(reshape.session_lists(sheet_rows))
    if files is None:
        validated = ex.validate_exports(export_files, sessions, prefix)
        catalog = ex.catalog_exports(export_files, prefix)
        files = ex.loadable_files(validated, catalog)
    tags = files.select("file_id", "team_id", "export_month", "source_rank")
    tidy = reshape.unpivot_attendance(sheet_rows, tags, sessions=sessions, tasks=tasks, keys=keys)
    return tidy.select("team_id", "file_id", "row_idx", "col_idx", "name", "session_name",
                       "session_date", "session_day_of_week", "attended",
                       "export_month", "source_rank")


def dedupe_oldest_wins(observations: DataFrame) -> DataFrame:
    """One row per key: lowest ``source_rank``, then lowest ``col_idx``, then ``row_idx``.

    An older 0 beats a newer 1; a member seen only in newer exports is kept.
    """
    order = observation_order(F.col("source_rank"), F.col("col_idx"), F.col("row_idx"))
    best = observations.groupBy(*DETAIL_KEY).agg(
        F.min(order).alias("_order"),
        F.min_by("attended", order).alias("attended"),
        F.min_by("file_id", order).alias("file_id"))
    return best.select(
        *DETAIL_KEY,
        day_of_week(F.col("session_date")).alias("session_day_of_week"),
        "attended", "file_id",
        F.shiftright(F.col("_order"), _COL_BITS + _ROW_BITS).cast("int").alias("source_rank"))


def drop_future_sessions(detail: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows strictly before ``as_of``; rows dated ``as_of`` itself go."""
    return detail.where(F.col("session_date") < as_of_date(as_of))


def combine_exports(observations: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Detail of all exports where the oldest export wins per member and session.

    The date is part of the key, so cutting before deduplication gives the
    same rows and shrinks the aggregation.
    """
    kept = dedupe_oldest_wins(drop_future_sessions(observations, as_of))
    return kept.select(*DETAIL_COLUMNS)


def merge_with_existing(existing: DataFrame, new: DataFrame,
                        as_of: dt.date | str | None = None, tasks: int | None = None,
                        keys: Sequence[str] = MEMBER_KEY) -> DataFrame:
    """Insert-only merge: saved rows win, new keys are added, then the date cut.

    For a key present in ``existing`` the saved row with the greatest
    ``attended`` is kept (repeated saved rows collapse); otherwise the new row.
    Both sides go through one aggregation.  ``tasks`` and ``keys`` are those with which
    ``new`` was ingested; only saved rows are then moved, to the new rows of their member.
    """
    cut = as_of_date(as_of)
    if tasks:
        existing = existing.repartition(tasks, *keys)
    saved = existing.select(*DETAIL_COLUMNS, F.lit(True).alias("_saved"))
    added = new.select(*DETAIL_COLUMNS, F.lit(False).alias("_saved"))
    both = saved.unionByName(added).where(F.col("session_date") < cut)
    merged = both.groupBy(*DETAIL_KEY).agg(
        F.max(F.when(F.col("_saved"), F.col("attended"))).alias("_saved_attended"),
        F.max(F.when(~F.col("_saved"), F.col("attended"))).alias("_new_attended"))
    return merged.select(
        *DETAIL_KEY, day_of_week(F.col("session_date")).alias("session_day_of_week"),
        F.coalesce("_saved_attended", "_new_attended").alias("attended"))


def export_conflicts(observations: DataFrame) -> DataFrame:
    """Keys whose attendance differs between exports, with the value oldest-wins keeps."""
    order = observation_order(F.col("source_rank"), F.col("col_idx"), F.col("row_idx"))
    per_key = observations.groupBy(*DETAIL_KEY).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("file_id").alias("files"),
        F.min("attended").alias("min_attended"),
        F.max("attended").alias("max_attended"),
        F.min_by("attended", order).alias("kept_attended"))
    return per_key.where(F.col("min_attended") != F.col("max_attended"))


def export_profile(observations: DataFrame, sessions: DataFrame, files: DataFrame) -> DataFrame:
    """Per loaded file: members, sessions, observations, attendance, date span, completeness.

    ``sessions`` are their session columns, one row each,
    ``files`` the loaded files ``(file_id, team_id, file_name)``.  Counting is
    two-level (per file and name, then per file), so no distinct count
    expands the rows.
    """
    per_name = observations.groupBy("file_id", "name").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("attended").alias("_attended"),
        F.min("session_date").alias("_first"), F.max("session_date").alias("_last"))
    per_file = per_name.groupBy("file_id").agg(
        F.sum("_rows").alias("rows_total"), F.count(F.lit(1)).alias("members"),
        F.sum("_attended").alias("attended_total"),
        F.min("_first").alias("first_session"), F.max("_last").alias("last_session"),
        F.min("_rows").alias("_min_rows"), F.max("_rows").alias("_max_rows"))
    cols = sessions.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("session_columns"),
        F.count_distinct("session_name", "session_date").alias("sessions"))
    out = files.select("team_id", "file_id", "file_name").join(cols, "file_id", "left") \
        .join(per_file, "file_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "team_id", "file_id", "file_name",
        F.coalesce("rows_total", zero).alias("rows_total"),
        F.coalesce("members", zero).alias("members"),
        # A file without members has session columns but no observed session.
        F.when(F.col("members") > 0, F.col("sessions")).otherwise(zero).alias("sessions"),
        F.coalesce("session_columns", zero).alias("session_columns"),
        F.coalesce("attended_total", zero).alias("attended_total"),
        "first_session", "last_session",
        (F.col("_min_rows").isNull()
         | ((F.col("_min_rows") == F.col("session_columns"))
            & (F.col("_max_rows") == F.col("session_columns")))).alias("complete"))


def combined_session_names(sheet_rows: DataFrame, sessions: DataFrame, files: DataFrame,
                           as_of: dt.date | str | None = None) -> DataFrame:
    """Distinct session names that :func:`combine_exports` produces for ``files``, without the melt.

    Every member row of a file has a cell under every session column, and
    deduplication keeps one row per key, so a name occurs in the combined
    detail exactly when it heads a session column (dated before ``as_of``)
    of a loaded file with at least one member row.  Taking them from the files'
    session lists avoids melting every member-session cell.
    """
    loaded = sessions.join(files.select("file_id"), "file_id", "left_semi")
    sessions = loaded.select("file_id", F.inline("sessions")).where(F.col("session_date") < as_of_date(as_of))
    with_members = reshape.filter_member_rows(sheet_rows).select("file_id").distinct()
    return sessions.join(with_members, "file_id", "left_semi").select("session_name").distinct()


def compare_details(before: DataFrame, after: DataFrame, tasks: int | None = None,
                    keys: Sequence[str] = MEMBER_KEY) -> DataFrame:
    """Per session: members' records only in ``before`` (lost), only in ``after`` (added), or changed.

    Repeated records count once, with their greatest value.  Sessions that are the same in both have no row.
    ``tasks`` and ``keys`` are those with which ``after`` was ingested; only ``before`` is then moved.
    """
    if tasks:
        before = before.repartition(tasks, *keys)
    both = before.select(*DETAIL_KEY, F.col("attended").alias("_before"), F.lit(None).cast("long").alias("_after")) \
        .unionByName(after.select(*DETAIL_KEY, F.lit(None).cast("long").alias("_before"), F.col("attended").alias("_after")))
    records = both.groupBy(*DETAIL_KEY).agg(F.max("_before").alias("_before"), F.max("_after").alias("_after"))
    sessions = records.groupBy("team_id", "session_name", "session_date").agg(
        F.count_if(F.col("_after").isNull()).alias("lost"), F.count_if(F.col("_before").isNull()).alias("added"),
        F.count_if(F.col("_before") != F.col("_after")).alias("changed"),
        F.coalesce(F.sum("_before"), F.lit(0)).alias("attended_before"),
        F.coalesce(F.sum("_after"), F.lit(0)).alias("attended_after"))
    return sessions.where("lost + added + changed > 0")
