"""Merging later deliveries of daily flows into a stored monthly panel.

A monthly value can depend on days of other months (the gap since the
previous revenue day crosses month boundaries), so the store keeps the
daily rows as well as the panel.  A merge:

1. writes the delivery's usable daily rows to a fresh folder
   (``daily/delivery=<id>/attempt=<run>``), partitioned by a hash bucket of
   the company;
2. recomputes, from the committed daily rows of the companies the delivery
   touches plus the new ones, every month of those companies.  A delivery
   sent again with corrections also touches the companies of the attempt it
   replaces, so those it leaves out lose the old rows (a new day
   changes its own month and, through the gaps, later ones; recomputing the
   company's whole, bounded history stays right even when a row's month
   label disagrees with its day);
3. rewrites only the panel buckets the delivery touches - their current
   rows without those companies, plus the companies' recomputed months -
   into a fresh folder, and only then appends a line to the manifest, which
   is the commit point.  A bucket's current rows live in the latest merge
   that wrote it.

A merge that finds another one committed since it started stops with
:class:`ConcurrentMergeError` and leaves the panel as the other made it; run
it again.  The check comes right before the commit and is no lock, so a
scheduler should still start one merge of a store at a time.

Only committed attempts count, and for each delivery only its latest
committed attempt, so a stop at any step leaves the previous panel current
and running the merge again (or twice) leaves the same table.  Nothing is
ever overwritten or deleted.  Only companies in the delivery are read back,
after pruning the stored files to the touched buckets, so reading history
costs in proportion to the companies a delivery touches, not to the whole
history.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from ..operators.daily import known_daily, normalise_daily
from ..operators.monthly import PANEL_COLUMNS, monthly_panel, publishable_panel
from ..sources.sinks import run_id, write_parquet
from ..sources.tables import DAILY_MEASURES

_ID = re.compile(r"^[A-Za-z0-9_-]+$")
# Stored daily rows are partitioned by a hash bucket of the company, so a
# merge reads back only the buckets of the companies it touches.  A store
# keeps the number of buckets it was started with.
BUCKET = "inn_bucket"
BUCKETS = 64
MANIFEST_SCHEMA = ("seq long, delivery_id string, attempt string, panel_path string, "
                   "n_buckets int, buckets array<int>, filled array<int>")


class ConcurrentMergeError(RuntimeError):
    """Another merge was committed after this one read the store."""


@dataclass(frozen=True)
class PreparedMerge:
    """A merge whose files are written but not yet part of the panel."""

    seq: int
    delivery_id: str
    attempt: str
    panel_path: str
    n_buckets: int
    buckets: list[int]
    filled: list[int]


def _bucket(n_buckets: int):
    return F.pmod(F.xxhash64(F.col("inn")), F.lit(n_buckets)).cast("int")


def _paths(root: str) -> dict[str, str]:
    return {
        "daily": os.path.join(root, "daily"),
        "panel": os.path.join(root, "panel"),
        "manifest": os.path.join(root, "manifest"),
    }


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(_paths(root)["manifest"])
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _latest_commit(spark: SparkSession, root: str):
    manifest = _manifest(spark, root)
    if manifest is None:
        return None
    return manifest.orderBy(F.col("seq").desc()).first()


def _bucket_paths(spark: SparkSession, root: str,
                  buckets: list[int] | None = None) -> list[str]:
    """Folders holding the current panel rows of ``buckets`` (all buckets by default).

    Each merge writes only the buckets it touched; a bucket's current rows
    are in the latest committed merge that wrote it, unless that left it
    empty.  At most one short path per bucket comes back to the driver.
    """
    manifest = _manifest(spark, root)
    if manifest is None:
        return []
    latest = (manifest.select("seq", "panel_path", "filled", F.explode("buckets").alias("b"))
              .withColumn("p", F.when(F.array_contains("filled", F.col("b")), F.col("panel_path")))
              .groupBy("b").agg(F.max_by("p", "seq").alias("p")).where("p IS NOT NULL"))
    if buckets is not None:
        latest = latest.where(F.col("b").isin(buckets))
    return [os.path.join(r["p"], f"{BUCKET}={r['b']}") for r in latest.collect()]


def _empty_panel(spark: SparkSession) -> DataFrame:
    empty = spark.createDataFrame([], "inn string, DT date, cutoff date, "
                                  + ", ".join(f"{m} double" for m in DAILY_MEASURES))
    return publishable_panel(monthly_panel(empty))


def current_panel(spark: SparkSession, root: str, buckets: list[int] | None = None) -> DataFrame:
    """The stored monthly panel, or the part of it in ``buckets`` (empty before any merge)."""
    paths = _bucket_paths(spark, root, buckets)
    if not paths:
        return _empty_panel(spark)
    return spark.read.parquet(*paths).select(*PANEL_COLUMNS)


def _committed_daily(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Daily rows of the latest committed attempt of every delivery, with their ``delivery``."""
    manifest = _manifest(spark, root)
    if manifest is None:
        manifest = spark.createDataFrame([], MANIFEST_SCHEMA)
    current = (manifest.groupBy(F.col("delivery_id").alias("delivery"))
               .agg(F.max_by("attempt", "seq").alias("attempt")))
    stored = spark.read.schema(StructType(schema.fields).add("delivery", StringType()).add("attempt", StringType())
                               ).parquet(_paths(root)["daily"])
    return stored.join(current, ["delivery", "attempt"], "left_semi").drop("attempt")


def prepare_merge(spark: SparkSession, root: str, raw_delivery: DataFrame, delivery_id: str,
                  n_buckets: int = BUCKETS) -> PreparedMerge:
    """Write everything a merge needs; the panel changes only with :func:`commit_merge`.

    ``n_buckets`` applies to a new store; give a larger one to a store that
    will hold more companies.
    """
    if not _ID.match(delivery_id):
        raise ValueError(f"invalid delivery id {delivery_id!r}")
    latest = _latest_commit(spark, root)
    seq = 1 if latest is None else latest["seq"] + 1
    n_buckets = n_buckets if latest is None else latest["n_buckets"]
    paths = _paths(root)
    attempt = run_id()
    good, _ = normalise_daily(raw_delivery)
    daily_path = os.path.join(paths["daily"], f"delivery={delivery_id}", f"attempt={attempt}")
    write_parquet(good.withColumn(BUCKET, _bucket(n_buckets)), daily_path, partition_by=[BUCKET])

    schema = StructType(good.schema.fields).add(BUCKET, IntegerType())
    new_rows = spark.read.schema(schema).parquet(daily_path)
    committed = _committed_daily(spark, root, schema)
    own = F.col("delivery") == delivery_id
    replaced = committed.where(own).drop("delivery")
    touched = known_daily(new_rows.unionByName(replaced)).select("inn", BUCKET).distinct()
    # At most n_buckets small numbers: the stored buckets the delivery touches.
    # Filtering on them prunes every other bucket's files at the scan.
    buckets = sorted(r[0] for r in touched.select(BUCKET).distinct().collect())
    history = (committed.where(~own).drop("delivery").unionByName(new_rows)
               .where(F.col(BUCKET).isin(buckets))
               .join(touched, ["inn", BUCKET], "left_semi").drop(BUCKET))
    recomputed = publishable_panel(monthly_panel(history))
    # Only the touched buckets are rewritten; the others stay where they are.
    kept = current_panel(spark, root, buckets).join(touched.select("inn"), "inn", "left_anti")
    merged = kept.unionByName(recomputed.select(*PANEL_COLUMNS)).withColumn(BUCKET, _bucket(n_buckets))

    panel_path = os.path.join(paths["panel"], f"seq={seq}-{attempt}")
    write_parquet(merged, panel_path, partition_by=[BUCKET])
    written = spark.read.schema(StructType(merged.schema.fields)).parquet(panel_path)
    filled = sorted(r[0] for r in written.select(BUCKET).distinct().collect())
    return PreparedMerge(seq, delivery_id, attempt, panel_path, n_buckets, buckets, filled)


def commit_merge(spark: SparkSession, root: str, merge: PreparedMerge) -> DataFrame:
    """Make a prepared merge part of the panel and return the panel."""
    latest = _latest_commit(spark, root)
    if (0 if latest is None else latest["seq"]) != merge.seq - 1:
        raise ConcurrentMergeError(f"delivery {merge.delivery_id!r} was prepared before {latest['delivery_id']!r} was merged")
    entry = spark.createDataFrame(
        [(merge.seq, merge.delivery_id, merge.attempt, merge.panel_path, merge.n_buckets, merge.buckets, merge.filled)],
        MANIFEST_SCHEMA)
    entry.write.mode("append").parquet(_paths(root)["manifest"])
    return current_panel(spark, root)


def merge_delivery(spark: SparkSession, root: str, raw_delivery: DataFrame, delivery_id: str,
                   n_buckets: int = BUCKETS) -> DataFrame:
    """Merge one delivery of raw daily rows into the panel stored under ``root``."""
    return commit_merge(spark, root, prepare_merge(spark, root, raw_delivery, delivery_id, n_buckets))
