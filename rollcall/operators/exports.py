"""Landed export files: month parsing, catalog, validation, new-file detection, ledger.

Everything here works on file metadata (one row per landed file), never on
sheet contents, except the session check of :func:`validate_exports`, which
takes the session list of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.files import DEFAULT_PREFIX, export_month, is_candidate
from rollcall.settings import bounded_broadcast

REJECTING_STATUSES = ["bad_name", "bad_month", "no_sessions"]


def export_months(export_files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Export month and reason (``ok``, ``bad_name``, ``bad_month``) of every landed file."""
    parsed = export_month(F.col("file_name"), prefix)
    return export_files.select("file_id", "file_name",
                               parsed["export_month"].alias("export_month"),
                               parsed["reason"].alias("reason"))


def latest_landings(export_files: DataFrame) -> DataFrame:
    """``(file_id, is_latest)``: whether each landing is the last one of its path.

    The latest landing per path is found with an aggregate (partial
    aggregation absorbs a path landed very many times) and joined back.
    """
    latest = (export_files.groupBy("path")
              .agg(F.max(F.struct("landed_at", "file_id"))["file_id"].alias("latest_file_id")))
    return (export_files.join(latest, "path", "left")
            .select("file_id", (F.col("file_id") == F.col("latest_file_id")).alias("is_latest")))


def candidates(export_files: DataFrame) -> DataFrame:
    """Workbook candidates: ``.xlsx`` names (case-sensitive), no ``~$`` lock files,
    one row per path (its latest landing)."""
    cands = export_files.where(is_candidate(F.col("file_name")))
    return (cands.join(latest_landings(cands), "file_id")
            .where("is_latest").drop("is_latest"))


def catalog_exports(export_files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per candidate with export month, oldest-first rank and team verdict.

    ``source_rank`` numbers a team's valid candidates from 0 by export month,
    then file name; ``team_ok`` is true when every candidate of the team has a
    valid name.  The window runs over file metadata, one row per file.
    """
    parsed = export_month(F.col("file_name"), prefix)
    cands = candidates(export_files).select(
        "team_id", "file_id", "file_name",
        parsed["export_month"].alias("export_month"), parsed["reason"].alias("reason"))
    valid = F.col("reason") == "ok"
    rank_w = Window.partitionBy("team_id", valid).orderBy("export_month", "file_name")
    team_w = Window.partitionBy("team_id")
    return cands.select(
        "team_id", "file_id", "file_name", "export_month",
        F.when(valid, (F.row_number().over(rank_w) - 1).cast("int")).alias("source_rank"),
        "reason",
        F.min(valid).over(team_w).alias("team_ok"))


def catalog_rejects(catalog: DataFrame) -> DataFrame:
    """Per team with bad names: every invalid file name with its reason, listed together."""
    return (catalog.where(F.col("reason") != "ok")
            .groupBy("team_id")
            .agg(F.array_sort(F.collect_list(F.struct("file_name", "reason"))).alias("invalid_files")))


def session_files(sessions: DataFrame) -> DataFrame:
    """``file_id`` of files with at least one session, from ``reshape.session_lists``."""
    return sessions.where(F.size("sessions") > 0).select("file_id")


def validate_exports(export_files: DataFrame, sessions: DataFrame,
                     prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Status of every landed file and whether its team can be loaded.

    ``sessions`` is the output of ``reshape.session_lists``.  Status is
    the first that applies: ``ignored`` (no candidate name), ``superseded``
    (its path landed again later), ``bad_name``/``bad_month``, ``no_sessions``
    (no sheet rows or no session header), else ``ok``.  A team is accepted
    when none of its files is ``bad_name``, ``bad_month`` or ``no_sessions``.
    """
    parsed = export_month(F.col("file_name"), prefix)
    with_sessions = session_files(sessions).withColumn("has_sessions", F.lit(True))
    files = (export_files
             .join(latest_landings(export_files), "file_id")
             .join(with_sessions, "file_id", "left"))
    status = (F.when(~is_candidate(F.col("file_name")), F.lit("ignored"))
              .when(~F.col("is_latest"), F.lit("superseded"))
              .when(parsed["reason"] != "ok", parsed["reason"])
              .when(F.col("has_sessions").isNull(), F.lit("no_sessions"))
              .otherwise(F.lit("ok")))
    checked = files.select("team_id", "file_id", "file_name", status.alias("status"))
    team_w = Window.partitionBy("team_id")
    rejecting = F.col("status").isin(REJECTING_STATUSES)
    return checked.withColumn("team_accepted", ~F.max(rejecting).over(team_w))


def quarantined_teams(validated: DataFrame) -> DataFrame:
    """Rejected teams with all their offending files and reasons, listed together."""
    return (validated.where(~F.col("team_accepted") & F.col("status").isin(REJECTING_STATUSES))
            .groupBy("team_id")
            .agg(F.array_sort(F.collect_list(F.struct("file_name", "status"))).alias("offending_files")))


def loadable_files(validated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Files to load: status ``ok`` of accepted teams, with export month and rank."""
    ok = validated.where((F.col("status") == "ok") & F.col("team_accepted")).select("file_id")
    return catalog.join(ok, "file_id").select("file_id", "team_id", "file_name",
                                              "export_month", "source_rank")


def find_new_exports(export_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates whose exact name is not yet in the team's ledger."""
    seen = bounded_broadcast(ledger.select("team_id", "file_name").distinct())
    return (candidates(export_files)
            .join(seen, ["team_id", "file_name"], "left_anti")
            .select("team_id", "file_id", "file_name"))


def file_ledger(ledger: DataFrame, validated: DataFrame, catalog: DataFrame,
                new_files: DataFrame, mode: str = "incremental") -> DataFrame:
    """Each team's ledger of processed file names after a run.

    ``incremental`` adds the new files of accepted teams to the earlier ledger;
    ``full`` replaces an accepted team's ledger with all its candidate names
    and leaves the ledgers of other teams as they were.
    """
    earlier = ledger.select("team_id", "file_name")
    accepted = validated.where("team_accepted").select("team_id").distinct()
    if mode == "incremental":
        added = new_files.join(accepted, "team_id", "left_semi").select("team_id", "file_name")
        return earlier.unionByName(added).distinct()
    if mode == "full":
        kept = earlier.join(accepted, "team_id", "left_anti")
        replaced = catalog.join(accepted, "team_id", "left_semi").select("team_id", "file_name")
        return kept.unionByName(replaced).distinct()
    raise ValueError(f"unknown ledger mode: {mode}")
