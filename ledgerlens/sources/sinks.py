"""Writing results: Parquet tables, catalog registration and the shared work folder.

Jobs write intermediate and final tables under the shared folder the cluster
names in ``spark.checkpoint.dir``, never on a machine-local path, so that any
executor and a restarted job see the same files.

Every run writes into a fresh folder (``run_path``) and then points the
catalog table at it.  "Replacing" a table therefore never deletes anything:
a rerun after a stop simply publishes a complete new copy, readers of the
table name always see a finished one, and old copies are left for the
retention policy of the storage to remove.
"""

from __future__ import annotations

import os
import re
import time
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from the session's ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint folder).  The job refuses to guess a local folder when neither
    is set, because a local path would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # The context's folder is a per-application subfolder; use its parent.
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(work_root(spark), "rdd-checkpoints"))


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return os.path.join(work_root(spark), *parts)


def run_id() -> str:
    """A sortable, unique name for one run's output folder."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for this run's copy of a table under the shared work folder."""
    return work_path(spark, *parts, f"run={run_id()}")


def _normalise(path: str) -> str:
    parsed = urlparse(path)
    p = parsed.path if parsed.scheme in ("file", "") else path
    return os.path.normpath(p).rstrip("/")


def reads_from(df: DataFrame, path: str) -> bool:
    """True if any file the DataFrame scans lies at or under ``path``."""
    target = _normalise(path)
    for f in df.inputFiles():
        src = _normalise(f)
        if src == target or src.startswith(target + "/"):
            return True
    return False


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into the new folder ``path``.

    The folder must not exist yet: nothing is ever overwritten, and a plan
    can never replace the files it is still reading.
    """
    if reads_from(df, path):
        raise ValueError(f"refusing to write {path}: the DataFrame reads from it")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def register_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register the Parquet files at ``path`` as catalog table ``table``.

    The table is external: dropping and re-creating the entry never touches
    the files, so a rerun simply points the name at the fresh copy.
    """
    if not _NAME.match(table):
        raise ValueError(f"invalid table name {table!r}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def publish(df: DataFrame, table: str, path: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and point ``table`` at it; returns the table."""
    write_parquet(df, path, partition_by)
    return register_table(spark=df.sparkSession, table=table, path=path)
