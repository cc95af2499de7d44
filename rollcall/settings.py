"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookups and other dimension tables are broadcast only when a bounded count
# proves they hold at most this many rows; larger ones take a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def fits(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so its cost is bounded even
    when the table turns out to be large; a large table is returned unchanged
    and the join falls back to a shuffle (or to adaptive execution's own
    runtime choice).
    """
    if fits(df, max_rows):
        return F.broadcast(df)
    return df


def shared_root(spark: SparkSession) -> str:
    """Folder shared by every executor, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local session
    without the setting gets a fresh folder of its own, which is then also
    registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="rollcall-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return os.path.join(shared_root(spark), "rollcall", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folders_with(spark: SparkSession, path: str, file_name: str) -> list[str]:
    """Names of the folders in ``path`` that hold a file of the given name, oldest file first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "*", file_name))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted((s.getModificationTime(), s.getPath().getParent().getName()) for s in fs.globStatus(pattern) or [])
    return [name for _, name in found]


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the plan only
    once (an unpersisted ``checkpoint()`` runs it twice: for the action and
    again for the write) and keeps column statistics for the planner.  The
    table lives under ``spark.checkpoint.dir``, so it survives the loss of
    any executor.
    """
    spark = df.sparkSession
    path = os.path.join(shared_root(spark), "rollcall", "stages", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
