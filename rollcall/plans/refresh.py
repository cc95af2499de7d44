"""Full and incremental refresh of every team's detail, summary, history and ledger.

A run validates the landed files, quarantines rejected teams (with every
offending file), tidies the loadable exports, deduplicates (oldest export
wins), stores raw-name history, renames sessions, writes per-team outputs and
finally updates the ledger.  The deduplicated rows are stored as a table
before the first write, so every write and the returned DataFrame derive
from one computed version of the data, and nothing that depends on the
changing state is recomputed after it has changed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.files import DEFAULT_PREFIX
from rollcall.operators import exports as ex
from rollcall.operators import history as hist
from rollcall.operators import reshape
from rollcall.operators.lookups import apply_name_mappings, changed_mappings
from rollcall.operators.summaries import session_summary
from rollcall.plans.store import RefreshStore
from rollcall.schemas import DETAIL_COLUMNS
from rollcall.settings import bounded_broadcast, checkpointed
from rollcall.sources.detail_text import write_detail, write_summary


class Landing:
    """The validated view of one landing area: files, sheets and verdicts."""

    def __init__(self, export_files: DataFrame, sheet_rows: DataFrame, prefix: str = DEFAULT_PREFIX):
        self.export_files = export_files
        self.sheet_rows = sheet_rows
        self.prefix = prefix
        # Session lists, file verdicts and ranks are read by every step of a
        # load; they hold one row per landed file, so they are computed once
        # and stored.
        self.sessions = checkpointed(reshape.session_lists(sheet_rows))
        self.validated = checkpointed(ex.validate_exports(export_files, self.sessions, prefix))
        self.catalog = checkpointed(ex.catalog_exports(export_files, prefix))
        self.spread = reshape.member_spread(sheet_rows, export_files)

    def accepted_teams(self) -> DataFrame:
        return self.validated.where("team_accepted").select("team_id").distinct()

    def rejected(self) -> DataFrame:
        return ex.quarantined_teams(self.validated)


def write_outputs(detail: DataFrame, store: RefreshStore, teams: DataFrame | None = None) -> None:
    """Write each team's detail and its session summary, replacing those teams' outputs.

    ``teams`` names teams whose outputs are replaced even if they have no rows.
    """
    write_detail(detail, store.detail_path, teams)
    write_summary(session_summary(detail), store.summary_path, teams)


def full_refresh(landing: Landing, name_lookup: DataFrame, store: RefreshStore,
                 as_of: dt.date | str | None = None) -> DataFrame:
    """Rebuild every accepted team from all its landed exports.

    Saved history and ledger are not read.  Rejected teams keep their earlier
    outputs, history and ledger.  Returns the mapped detail.
    """
    run_id = uuid.uuid4().hex
    store.finish_changes()
    store.quarantine(landing.rejected(), run_id)
    files = ex.loadable_files(landing.validated, landing.catalog)
    observations = hist.ingest_exports(landing.export_files, landing.sheet_rows, landing.prefix, files, landing.sessions,
                                       **landing.spread)
    accepted = landing.accepted_teams()
    raw, change = store.stage_history(hist.combine_exports(observations, as_of), accepted)
    store.apply_history(change)
    # Renaming is a broadcast lookup over the stored rows: cheap and
    # deterministic, so it is recomputed rather than stored again.
    detail = apply_name_mappings(raw, name_lookup)
    write_outputs(detail, store, accepted)
    names = landing.catalog.join(accepted, "team_id", "left_semi").select("team_id", "file_name")
    store.replace_ledger(names, accepted)
    return detail


class IncrementalRun:
    """One incremental load, as separate steps so that a stopped run can be resumed.

    ``prepare`` computes the merged history of teams with new files and stages
    it; ``store_history`` puts it in place of the earlier one; ``write_outputs`` rewrites those teams' outputs; ``commit_ledger``
    adds the new file names last.  Running all steps again after a stop at
    any point gives the same detail, history and ledger as one clean run.
    """

    def __init__(self, landing: Landing, name_lookup: DataFrame, store: RefreshStore,
                 as_of: dt.date | str | None = None):
        self.landing = landing
        self.name_lookup = name_lookup
        self.store = store
        self.as_of = as_of
        self.run_id = uuid.uuid4().hex
        self.merged: DataFrame | None = None
        self.change: str | None = None
        self.new_files: DataFrame | None = None

    def prepare(self) -> None:
        landing, store = self.landing, self.store
        store.finish_changes()
        store.quarantine(landing.rejected(), self.run_id)
        new = ex.find_new_exports(landing.export_files, store.ledger())
        accepted = landing.accepted_teams()
        new_ok = (new.join(accepted, "team_id", "left_semi")
                  .join(landing.validated.where(F.col("status") == "ok").select("file_id"), "file_id", "left_semi"))
        self.new_files = checkpointed(new_ok.select("team_id", "file_id", "file_name"))
        teams = self.new_files.select("team_id").distinct()
        ranked = landing.catalog.join(self.new_files.select("file_id"), "file_id").withColumn(
            "source_rank", (F.row_number().over(
                Window.partitionBy("team_id").orderBy("export_month", "file_name")) - 1).cast("int"))
        observations = hist.ingest_exports(landing.export_files, landing.sheet_rows, landing.prefix,
                                           ranked.select("file_id", "team_id", "export_month", "source_rank"),
                                           landing.sessions, **landing.spread)
        new_rows = hist.combine_exports(observations, self.as_of)
        saved = store.history().join(teams, "team_id", "left_semi")
        # Saved sessions from the cutoff on stay in the history; only the detail leaves them out.
        merged = hist.merge_with_existing(saved, new_rows, dt.date.max, **landing.spread)
        self.merged, self.change = store.stage_history(merged, teams)

    def store_history(self) -> None:
        self.store.apply_history(self.change)

    def detail(self) -> DataFrame:
        return apply_name_mappings(hist.drop_future_sessions(self.merged, self.as_of), self.name_lookup)

    def write_outputs(self) -> DataFrame:
        detail = self.detail()
        write_outputs(detail, self.store)
        return detail

    def commit_ledger(self) -> None:
        self.store.extend_ledger(self.new_files.select("team_id", "file_name"))


def incremental_refresh(landing: Landing, name_lookup: DataFrame, store: RefreshStore,
                        as_of: dt.date | str | None = None) -> DataFrame:
    """Load each accepted team's unseen exports into its history and rewrite its outputs.

    Teams without a new file are skipped; an older export that lands after a
    newer one was loaded loses to the saved history.  Returns the mapped
    detail of the teams loaded.
    """
    run = IncrementalRun(landing, name_lookup, store, as_of)
    run.prepare()
    run.store_history()
    detail = run.write_outputs()
    run.commit_ledger()
    return detail


def rebuild_renamed_outputs(store: RefreshStore, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rewrite the outputs of every team whose detail differs between two name lookups.

    Saved history and ledger stay as they are, and so do the outputs of other
    teams.  Only rows whose name changes are compared: each counts once for its new
    name and once against its old one, so names that merely swap places cancel out.
    Returns the new session summary of the teams rebuilt.
    """
    history = store.history()
    renamed = history.join(bounded_broadcast(changed_mappings(before, after)), F.col("session_name") == F.col("key"))
    sides = F.inline(F.array(F.struct(F.col("old").alias("_name"), F.lit(-1).alias("_sign")),
                             F.struct(F.col("new").alias("_name"), F.lit(1).alias("_sign"))))
    rest = [c for c in DETAIL_COLUMNS if c != "session_name"]
    teams = checkpointed(renamed.select(*rest, sides).groupBy(*rest, "_name").agg(F.sum("_sign").alias("_balance"))
                         .where("_balance <> 0").select("team_id").distinct())
    detail = apply_name_mappings(history.join(teams, "team_id", "left_semi"), after)
    write_outputs(detail, store, teams)
    return session_summary(detail)
