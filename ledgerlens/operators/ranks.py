"""Exact ranks and running values over any number of rows.

A window over a whole column would bring it into one task.  Here rows are
sorted across all tasks, each task adds up its own part, and the parts before
it are added from one small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import run_path, write_parquet

PART_ROWS = 1 << 18


def sorted_parts(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``rows`` in stored parts that follow each other by ``group`` and ``value``, numbered in ``_part``.

    The functions below make such parts themselves.  Given rows that have them
    already, they use and keep them, so several running values need one sort.
    There is a part for every ``PART_ROWS`` rows and a task for every part, so
    what a task sorts stays the same however many rows there are.
    """
    if "_part" in rows.columns:
        return rows
    spark = rows.sparkSession
    rows = spark.read.parquet(write_parquet(rows, run_path(spark, "running-rows")))
    parts = rows.count() // PART_ROWS + 1
    path = write_parquet(rows.repartitionByRange(parts, group, value).withColumn("_part", F.spark_partition_id()), run_path(spark, "running-totals"))
    return spark.read.parquet(path).repartition(parts, group, "_part")


def running_totals(rows: DataFrame, group: str, value: str, *amounts: str) -> DataFrame:
    """``rows`` with, for each of ``amounts``, its sum up to this row (``<amount>_upto``) and over the group (``<amount>_all``).

    Rows are added in the order of ``value`` within each ``group``; a group has each value once.
    """
    parted = sorted_parts(rows, group, value)
    own_parts = [] if "_part" in rows.columns else ["_part"]
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parted.groupBy(group, "_part").agg(*[F.sum(a).alias(f"_{a}") for a in amounts]).select(
        group, "_part", *[F.coalesce(F.sum(f"_{a}").over(before), F.lit(0)).alias(f"_{a}_before") for a in amounts],
        *[F.sum(f"_{a}").over(whole).alias(f"{a}_all") for a in amounts])
    own = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (parted.join(parts, [group, "_part"])
            .withColumns({f"{a}_upto": F.sum(a).over(own) + F.col(f"_{a}_before") for a in amounts})
            .drop(*own_parts, *[f"_{a}_before" for a in amounts]))


def greatest_before(rows: DataFrame, group: str, value: str, *columns: str) -> DataFrame:
    """``rows`` with, for each of ``columns``, its greatest value in the rows before this one (``<column>_before``).

    Rows follow each other in the order of ``value`` within each ``group``; a
    group has each value once.  The first row of a group gets NULL.
    """
    parted = sorted_parts(rows, group, value)
    own_parts = [] if "_part" in rows.columns else ["_part"]
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parted.groupBy(group, "_part").agg(*[F.max(c).alias(f"_{c}") for c in columns]).select(
        group, "_part", *[F.max(f"_{c}").over(before).alias(f"_{c}_parts") for c in columns])
    own = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (parted.join(parts, [group, "_part"])
            .withColumns({f"{c}_before": F.greatest(F.max(c).over(own), F.col(f"_{c}_parts")) for c in columns})
            .drop(*own_parts, *[f"_{c}_parts" for c in columns]))
