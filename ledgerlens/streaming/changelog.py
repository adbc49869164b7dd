"""An idempotent, keyed result table for streaming aggregations.

Structured Streaming emits, in update mode, the new value of every key a
micro-batch changed.  ``ChangelogTable`` stores each attempt of a
micro-batch in its own folder (``updates/batch=<id>/attempt=<run>``).  A
batch replayed after a failure recomputes the same values, so a key's
current value is its row from the latest (batch, attempt) that touched it:
a restart never double-counts and nothing is ever deleted.  The current
table is a grouped ``max_by`` over the log; ``compact`` writes it to a
fresh snapshot folder so readers need not scan the whole log.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import run_id


class ChangelogTable:
    """Keyed table at ``root``, updated in place by streaming micro-batches."""

    def __init__(self, root: str, keys: Sequence[str]):
        self.root = root
        self.keys = list(keys)
        self.updates = os.path.join(root, "updates")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: store this attempt of the micro-batch's updated rows."""
        folder = os.path.join(self.updates, f"batch={int(batch_id)}", f"attempt={run_id()}")
        batch.write.mode("errorifexists").parquet(folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current value of every key (its row from the latest batch attempt that changed it)."""
        log = spark.read.option("basePath", self.updates).parquet(self.updates)
        values = [c for c in log.columns if c not in self.keys and c not in ("batch", "attempt")]
        order = F.struct(F.col("batch"), F.col("attempt"))
        latest = F.max_by(F.struct(*values), order).alias("_row")
        return log.groupBy(*self.keys).agg(latest).select(*self.keys, "_row.*")

    def compact(self, spark: SparkSession) -> DataFrame:
        """Write the current table to a new snapshot folder and return it."""
        path = os.path.join(self.root, "snapshots", f"run={run_id()}")
        self.read(spark).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
