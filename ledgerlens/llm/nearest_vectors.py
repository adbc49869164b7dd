"""Approximate nearest neighbours along shifted Hilbert curves.

Each curve orders all vectors after its own random rotation, projection and
shift.  The order is cut into ranges of about equally many vectors, and a query
meets the candidates of its own and the two neighbouring ranges.  Their inner
products are computed exactly and the results of all curves are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, stored

CURVES, RANGES, LEAST_RANGE = 12, 25, 512
DIMENSIONS, BITS = 8, 7
GROUP_ROWS = 1 << 14


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer cells (rows x dimensions, ``bits`` each).

    From the highest bit down, the cube around each cell is reflected or its
    axes are exchanged so that consecutive sub-cubes touch; the Gray code of
    the resulting bits is the position.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap if i else 0
    key = np.zeros(x.shape[1], np.int64)
    parity = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            parity ^= (axis >> bit) & 1
            key = key << 1 | parity
    return key


def curve_keys(vectors: np.ndarray, longest: float, curve: int, as_query: bool) -> np.ndarray:
    """Keys of ``vectors`` on one curve.

    One more coordinate makes all candidates equally long and queries are
    stretched to that length, so that near points have large inner products.
    """
    rng = np.random.default_rng(1000 + curve)
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    if as_query:
        full = np.hstack([vectors / norm, np.zeros_like(norm)])
    else:
        full = np.hstack([vectors / longest, np.sqrt(np.maximum(0, 1 - (norm / longest) ** 2))])
    rotation, _ = np.linalg.qr(rng.normal(size=(full.shape[1],) * 2))
    size = min(DIMENSIONS, full.shape[1])
    spread = 3 / np.sqrt(full.shape[1])
    place = (full @ rotation[:, :size] / spread + 1) / 4 + rng.random(size) / 2
    return hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1))


def distinct_vectors(rows: DataFrame, copies: int) -> DataFrame:
    """Usable vectors once each, with the ``copies`` smallest ids that carry them.

    ``rows`` has ``vec_id`` and ``embedding``.  Null, empty and zero vectors and
    those with null or non-finite components are left out, as are null ids.
    """
    usable = ("vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    order = Window.partitionBy("embedding").orderBy("vec_id")
    return (rows.select("vec_id", "embedding").where(usable).distinct().withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= copies)
            .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("id", F.col("ids")[0])
            .withColumn("norm", F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))))


def range_bounds(placed: DataFrame, ranges: int) -> DataFrame:
    """The keys that cut each ``curve`` into up to ``ranges`` ranges, none of them empty.

    A range ends with its upper bound.  A key that many vectors share makes
    several quantiles equal; they are one bound.
    """
    cuts = [i / ranges for i in range(1, ranges)] or [1.0]
    quantiles = placed.groupBy("curve").agg(F.percentile_approx("key", cuts, 10_000).alias("bounds"), F.max("key").alias("last"))
    return quantiles.select("curve", F.array_distinct(F.filter("bounds", lambda b: b < F.col("last"))).alias("bounds"))


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Nearest means the largest inner product, equal ones by smaller id; a query
    isn't its own neighbour.  ``queries`` is a subset of ``rows``.  Vectors
    must all have the same length.
    """
    spark = rows.sparkSession
    vectors = stored(distinct_vectors(rows, k + 1), "distinct-vectors")
    asked = (queries.select(F.col("vec_id").alias("query_id"), "embedding").distinct()
             .join(vectors.select("embedding", "id"), "embedding").select("query_id", "id"))
    n, longest = vectors.agg(F.count("*"), F.max("norm")).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ranges = max(1, min(RANGES, n // LEAST_RANGE))

    def keys(as_query: bool):
        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = np.stack(batch.column("embedding").to_numpy(zero_copy_only=False)).astype(float)
                    for curve in range(CURVES):
                        key = curve_keys(x, longest, curve, as_query)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("id"), batch.column("embedding"), pa.array(np.full(len(key), curve, np.int32)), pa.array(key)],
                            ["id", "embedding", "curve", "key"])
        return apply

    schema = "id long, embedding array<float>, curve int, key long"
    placed = vectors.select("id", F.col("embedding").cast("array<float>").alias("embedding")).mapInArrow(keys(False), schema)
    seeking = (vectors.join(asked.select("id").distinct(), "id").select("id", F.col("embedding").cast("array<float>").alias("embedding"))
               .mapInArrow(keys(True), schema))
    # A few hundred rows at most: the bounds of each curve, and into how many parts each range is split.
    bounds = F.broadcast(spark.createDataFrame(range_bounds(placed, ranges).collect(), "curve int, bounds array<long>"))
    number = F.size(F.filter("bounds", lambda b: b < F.col("key")))
    ranged = placed.join(bounds, "curve").select("curve", number.alias("range"), "id", "embedding")
    sizes = ranged.groupBy("curve", "range").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts"))
    sizes = F.broadcast(spark.createDataFrame(sizes.collect(), "curve int, range int, parts int"))
    candidates = ranged.join(sizes, ["curve", "range"]).select("curve", "range", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id", "embedding")
    near = F.explode(F.sequence(F.greatest(number - 1, F.lit(0)), F.least(number + 1, F.size("bounds"))))
    seeking = (seeking.join(bounds, "curve").select("curve", near.alias("range"), "id", "embedding").join(sizes, ["curve", "range"])
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))

    def compare(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(other):
            y, ids = np.stack(other["embedding"]).astype(float), other["id"].to_numpy()
            for start in range(0, len(own), 256):
                some = own.iloc[start:start + 256]
                score = np.stack(some["embedding"]).astype(float) @ y.T
                best = np.argpartition(-score, min(k, len(ids) - 1), axis=1)[:, :k + 1]
                found.append(pd.DataFrame({"id": np.repeat(some["id"].to_numpy(), best.shape[1]), "near": ids[best].ravel(),
                                           "score": np.take_along_axis(score, best, 1).ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "near": [], "score": []})

    group = ["curve", "range", "part"]
    met = seeking.groupBy(*group).cogroup(candidates.groupBy(*group)).applyInPandas(compare, "id long, near long, score double")
    best = Window.partitionBy("id").orderBy(F.desc("score"), "near")
    met = met.groupBy("id", "near").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    spread = met.join(vectors.select(F.col("id").alias("near"), "ids"), "near").select("id", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(spread, "id").where("query_id <> vec_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose id is divisible by 20, among all embeddings."""
    rows = read_table(spark, base_dir, "embeddings")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
