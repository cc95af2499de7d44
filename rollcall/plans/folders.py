"""From folders of workbooks to a lasting store, one call after another.

Each club has a folder named by its number, ``<location>/<team_id>/<file>.xlsx``.
A call loads the workbooks whose names the store's ledger does not list yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.files import DEFAULT_PREFIX
from rollcall.operators.lookups import apply_name_mappings
from rollcall.plans.refresh import Landing, incremental_refresh
from rollcall.plans.store import RefreshStore
from rollcall.settings import bounded_broadcast, checkpointed
from rollcall.sources.workbooks import decode_files, rejects_of, sheet_rows_of, workbook_files


def listed_workbooks(files: DataFrame) -> DataFrame:
    """The landed-file table of found workbooks; the team is the number of the folder that holds them."""
    return files.select(
        F.monotonically_increasing_id().alias("file_id"),
        F.regexp_extract("path", "([0-9]+)/[^/]+$", 1).try_cast("long").alias("team_id"), "path",
        F.regexp_extract("path", "[^/]+$", 0).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"), F.col("length").alias("byte_size"),
    ).where("team_id is not null and not startswith(file_name, '~$')")


def load_folders(spark: SparkSession, location: str, store: RefreshStore, name_lookup: DataFrame,
                 as_of: dt.date | str | None = None, prefix: str = DEFAULT_PREFIX) -> None:
    """Load every folder's new workbooks into ``store`` and rewrite the outputs of those folders.

    Only folders with a new file name are decoded.  A folder with a badly
    named, undecodable or sessionless workbook stays as it is; the store lists
    its faulty files together, and the workbooks that could not be decoded.
    """
    files = workbook_files(spark, location)
    listed = checkpointed(listed_workbooks(files))
    new = listed.join(store.ledger(), ["team_id", "file_name"], "left_anti").select("team_id").distinct()
    active = checkpointed(listed.join(new, "team_id", "left_semi"))
    if active.isEmpty():
        return
    decoded = checkpointed(decode_files(files.join(bounded_broadcast(active.select("path")), "path", "left_semi")))
    store.report_undecodable(rejects_of(decoded))
    sheets = sheet_rows_of(decoded).join(active.select("path", "file_id"), "path").select("file_id", "row_idx", "cells")
    incremental_refresh(Landing(active, sheets, prefix), name_lookup, store, as_of)


def stored_detail(store: RefreshStore, name_lookup: DataFrame) -> DataFrame:
    """All detail in the store, with sessions renamed by the lookup."""
    return apply_name_mappings(store.history(), name_lookup)
