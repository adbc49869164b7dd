"""Exact deduplication by merging sorted runs of digests in a tree.

Each task sorts the digests of its rows into a run with one entry per text.
In every round, sixteen tasks exchange their runs: the next hexadecimal digit of
the digest decides which of them merges an entry.  After the last round each
task holds all entries of its own small range of digests.

Copies are merged at every level, so a text that fills a third of the table is
one entry per run from the start.  A task never merges more than about as many
entries as one task had at first, whatever the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, stored

FAN_IN = 16
RUN_ROWS = 1 << 20
#: A text in a run: its digest as four numbers, the best row so far (by rank, then place) and the number of rows.
ENTRY = np.dtype([("digest", "<u8", 4), ("rank", "<i8"), ("row", "<i8"), ("size", "<i8")])
NO_ID = -(1 << 63)
RUNS_SCHEMA = "part long, range long, run binary"


def merged(entries: np.ndarray) -> np.ndarray:
    """One entry per digest, in ascending order: the highest rank stays, and the sizes are added up."""
    entries = entries[np.lexsort((entries["row"], entries["rank"], *entries["digest"].T[::-1]))]
    # Texts are copies only if all 256 bits agree.
    last = np.append((entries["digest"][1:] != entries["digest"][:-1]).any(axis=1), True)[:len(entries)]
    total = np.cumsum(entries["size"])[last]
    out = entries[last]
    out["size"] = np.diff(total, prepend=0)
    return out


def dealt(run: np.ndarray, part: int, digits: int, level: int) -> pa.Table:
    """``run`` cut by the digest's digit at ``level``; the pieces go to the group of tasks that ``part`` belongs to."""
    digit = (run["digest"][:, 0] >> np.uint64(60 - 4 * level)) & np.uint64(FAN_IN - 1)
    cut = np.searchsorted(digit, np.arange(FAN_IN + 1))
    pieces = [(digits * FAN_IN + k, run[a:b].tobytes()) for k, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if a < b]
    return pa.table({"part": pa.array([part // FAN_IN] * len(pieces), pa.int64()), "range": pa.array([r for r, _ in pieces], pa.int64()),
                     "run": pa.array([p for _, p in pieces], pa.binary())})


def first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of one task, each of at most about ``RUN_ROWS`` rows, dealt for the first round."""
    part, waiting = TaskContext.get().partitionId(), []
    for batch in batches:
        new = np.zeros(batch.num_rows, ENTRY)
        new["digest"] = np.frombuffer(b"".join(batch.column("digest").to_pylist()), ">u8").reshape(-1, 4)
        new["rank"], new["row"], new["size"] = batch.column("rank").to_numpy(), batch.column("row").to_numpy(), 1
        waiting.append(new)
        if sum(map(len, waiting)) >= RUN_ROWS:
            yield from dealt(merged(np.concatenate(waiting)), part, 0, 0).to_batches()
            waiting = []
    if waiting:
        yield from dealt(merged(np.concatenate(waiting)), part, 0, 0).to_batches()


def merged_runs(rows: DataFrame) -> DataFrame:
    """Every text that several of ``rows`` have: ``digest``, the ``rank`` and ``row`` that stay, and its ``size``."""
    parts, rounds = rows.rdd.getNumPartitions(), 1
    while FAN_IN ** rounds < parts:
        rounds += 1

    def merge(level: int):
        def apply(pieces: pa.Table) -> pa.Table:
            run = merged(np.frombuffer(b"".join(pieces["run"].to_pylist()), ENTRY))
            return dealt(run, pieces["part"][0].as_py(), pieces["range"][0].as_py(), level)
        return apply

    def shared(pieces: pa.Table) -> pa.Table:
        run = merged(np.frombuffer(b"".join(pieces["run"].to_pylist()), ENTRY))
        run = run[run["size"] > 1]
        return pa.table({"digest": pa.array([d.tobytes() for d in run["digest"].astype(">u8")], pa.binary()),
                         **{c: pa.array(run[c]) for c in ("rank", "row", "size")}})

    runs = rows.select("digest", "rank", "row").mapInArrow(first_runs, RUNS_SCHEMA)
    for level in range(1, rounds):
        runs = runs.groupBy("part", "range").applyInArrow(merge(level), RUNS_SCHEMA)
    return runs.groupBy("part", "range").applyInArrow(shared, "digest binary, rank long, row long, size long")


def exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Every row of ``docs`` with the row that stays for its text.

    Of equal texts the row with the ``keep`` (largest or smallest) ``doc_id``
    stays.  A null text equals an empty one.  Of rows that also share their id
    exactly one stays, and a row without id only if no copy has one.  An empty
    table gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be largest or smallest, not {keep!r}")

    def ranked(ids: Column) -> Column:
        """Ids as ranks and back: inverting the bits turns the order round."""
        return ids if keep == "largest" else F.bitwise_not(ids)

    rank = F.coalesce(ranked(F.col("doc_id")), F.lit(NO_ID))
    rows = stored(docs.select("doc_id", rank.alias("rank"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
                  .withColumn("row", F.monotonically_increasing_id()), "text-digests")
    best = F.when(F.col("best") != NO_ID, ranked(F.col("best")))
    groups = merged_runs(rows).select("digest", F.col("rank").alias("best"), F.col("row").alias("best_row"), "size")
    return rows.join(groups, "digest", "left").select(
        "doc_id", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(best).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("best_row"), F.lit(True)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies in the ``documents`` table; the row with the largest id of each text stays."""
    return exact_copies(read_table(spark, base_dir, "documents"))
