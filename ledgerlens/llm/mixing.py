"""Mixing sources to target weights by highest quotients.

The mix is dealt out in blocks of equally many words.  Sainte-Lague's method
gives every source, and then every shard of a source, a whole number of
blocks.  Within a shard the documents stand in a seeded order, and its blocks
are taken from the front, going round again when a source is repeated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table

BLOCK_WORDS = 32
SHARD_DOCUMENTS = 4096
MOST_REPEATS = 3
WEIGHTS = (5.0, 2.0, 1.0)


def targets(sizes: np.ndarray, weights: np.ndarray, limit: float = MOST_REPEATS) -> np.ndarray:
    """Shares of the total size by weight, none above ``limit`` times its size; the excess is shared again."""
    out, open_ = np.zeros(len(sizes)), sizes > 0
    out[~open_] = 0
    rest = float(sizes.sum())
    while open_.any():
        share = rest * weights * open_ / weights[open_].sum()
        full = open_ & (share > limit * sizes)
        if not full.any():
            return np.where(open_, share, out)
        out[full] = limit * sizes[full]
        rest, open_ = float(sizes.sum()) - out.sum(), open_ & ~full
    return out


def highest_quotients(claims: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague: seats for each claim, won by the highest quotients claim / (2 k + 1).

    Most seats follow from a divisor found by bisection; the last few are then
    given out one at a time, the first claim winning ties.
    """
    won = np.zeros(len(claims), np.int64)
    if seats <= 0 or claims.sum() <= 0:
        return won
    low, high = claims.sum() / seats / 4, claims.sum() * 4
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if np.floor(claims / middle + 0.5).sum() > seats else (low, middle)
    won = np.floor(claims / high + 0.5).astype(np.int64)
    for _ in range(max(0, seats - int(won.sum()))):
        won[np.argmax(claims / (2 * won + 1))] += 1
    return won


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """Every document with the words that the mix takes from it, repeats counted.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  Sources stand in
    code-point order with null last, and ``weights`` repeat over them.  Rows
    without words and tables without rows take nothing.  Equal rows are
    separate documents.  The same rows and seed give the same mix.
    """
    spark = docs.sparkSession
    totals = (docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
              .orderBy(F.col("source").asc_nulls_last()).toPandas())
    sizes = totals["source_size"].to_numpy(float)
    totals["target"] = targets(sizes, np.resize(np.array(weights), len(totals)))
    blocks = highest_quotients(totals["target"].to_numpy(float), round(totals["target"].sum() / block_words))
    totals["source_taken"] = np.minimum(blocks * block_words, MOST_REPEATS * sizes).astype(np.int64)
    totals["shards"] = -(-totals["n"] // SHARD_DOCUMENTS)
    sources = spark.createDataFrame(
        list(totals[["source", "source_size", "target", "source_taken", "shards"]].itertuples(index=False, name=None)),
        "mix_source string, source_size long, target double, source_taken long, shards long")

    rows = docs.join(sources, F.col("source").eqNullSafe(F.col("mix_source"))).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards"))

    def deal(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        size, taken = shards["shard_size"].to_numpy(float), int(shards["source_taken"].iloc[0])
        quota = highest_quotients(size, taken // block_words) * block_words
        whole = taken >= MOST_REPEATS * size.sum()
        shards["quota"] = (MOST_REPEATS * size if whole else np.minimum(quota, MOST_REPEATS * size)).astype(np.int64)
        return shards[["mix_source", "shard", "shard_size", "quota"]]

    quotas = (rows.groupBy("mix_source", "shard", "source_taken").agg(F.sum("size").alias("shard_size"))
              .groupBy("mix_source").applyInPandas(deal, "mix_source string, shard long, shard_size long, quota long")
              .select(F.col("mix_source").alias("q_source"), F.col("shard").alias("q_shard"), "shard_size", "quota"))
    order = Window.partitionBy("mix_source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    dealt = rows.withColumn("end", end).join(
        quotas, F.col("mix_source").eqNullSafe(F.col("q_source")) & (F.col("shard") == F.col("q_shard")))
    rounds = F.when(F.col("shard_size") > 0, F.expr("quota div shard_size")).otherwise(0)
    front = F.when(F.col("shard_size") > 0, F.expr("quota % shard_size")).otherwise(0)
    part = F.greatest(F.lit(0), F.least("size", front - F.col("end") + F.col("size")))
    return dealt.select("doc_id", "size", "source_size", "target", (F.col("size") * rounds + part).cast("long").alias("taken"))


def sized(docs: DataFrame) -> DataFrame:
    """Documents with their number of words as ``size``; a null text has none."""
    return docs.select("doc_id", "source", F.coalesce(F.expr(r"regexp_count(text, '[^ \\t-\\r]+')"), F.lit(0)).cast("long").alias("size"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix over the ``documents`` table: each document's size and the words taken from it."""
    return mix(sized(read_table(spark, base_dir, "documents")))
