"""Readers and writers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import run_path, write_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
PARTS_SCHEMA = "key string, part long, data binary"
FAN_IN = 32


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, which also cuts its lineage."""
    path = write_parquet(df, run_path(df.sparkSession, "llm", name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(divisor: int) -> Column:
    """A document's fixed fold: the remainder of the CRC-32 of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def summed_arrays(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]],
                  dtype: type) -> dict[str, np.ndarray]:
    """Count something over all ``rows`` and return the totals, one array per key.

    ``count`` turns the batches of one task into arrays of a fixed length.
    Tasks are then summed in a tree of groups of at most ``FAN_IN`` arrays,
    so no task and not the driver ever holds the arrays of all tasks.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for key, data in count(batches).items():
            yield pa.RecordBatch.from_pydict(
                {"key": [key], "part": [part], "data": [data.astype(dtype).tobytes()]},
                pa.schema([("key", pa.string()), ("part", pa.int64()), ("data", pa.binary())]))

    def add(group):
        total = sum(np.frombuffer(d, dtype) for d in group["data"])
        return group.head(1)[["key", "part"]].assign(data=[total.astype(dtype).tobytes()])

    width = rows.rdd.getNumPartitions()
    sums = rows.mapInArrow(partial, PARTS_SCHEMA)
    while True:
        sums = (sums.withColumn("part", F.expr(f"part div {FAN_IN}"))
                .groupBy("key", "part").applyInPandas(add, PARTS_SCHEMA))
        width = -(-width // FAN_IN)
        if width <= 1:
            break
    return {r.key: np.frombuffer(r.data, dtype) for r in sums.collect()}
