"""Near-duplicate documents by an exact n-gram Jaccard join with adaptive prefixes.

All shingles have one global order, common ones last.  Two sets that are
similar enough must share a shingle among the first few of each (its prefix),
and at least l of them when both prefixes are l - 1 longer.  Documents whose
prefix would meet many others get a longer one and must share more of it
before their sets are compared.

Copies are joined as one set.  Every candidate is first compared with a few
leaders per shingle, in rounds with other leaders each, which ties large
groups together with few comparisons; afterwards only pairs in different
groups are left to compare.  Sets of ordinary length bring their whole prefix
to that last join, so a pair is counted where it first meets instead of once
for every shingle it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .tables import read_table, stored
from .text_arrays import code_points, hash_spans, in_pieces, mix, slices, spans

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
COMMON_SHINGLES = 1 << 18
CANDIDATES_PER_STEP, LONGEST_STEP = 100, 4
CHUNK_SHINGLES = 1 << 21
BROADCAST_IDS = 1 << 20
LEADERS, LEADER_ROUNDS = 4, 2
LISTED_SHINGLES = 256


def shingle_sets(texts: list[str], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of every text, one after the other, and their offsets.

    Words are separated by ASCII white space and compared without regard to
    ASCII capitals.  A text with fewer than ``size`` words is one shingle; one
    without words has none.
    """
    cp, offsets = code_points(texts)
    starts, ends, first = spans(~((cp == 32) | ((cp >= 9) & (cp <= 13))), offsets)
    word = hash_spans(np.where((cp >= 65) & (cp <= 90), cp + 32, cp), starts, ends)
    n = np.diff(first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    text_of = np.repeat(np.arange(len(texts)), count)
    begin = np.arange(len(text_of)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[:-1], count)
    last = first[1:][text_of]
    shingle = np.zeros(len(begin), np.uint64)
    for k in range(size):
        inside = begin + k < last
        shingle = mix(shingle * np.uint64(3) + np.where(inside, word[np.minimum(begin + k, len(word) - 1)], 0) + inside) if len(word) else shingle
    order = np.lexsort((shingle, text_of))
    shingle, text_of = shingle[order], text_of[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text_of[1:] != text_of[:-1])
    return shingle[new], np.searchsorted(text_of[new], np.arange(len(texts) + 1))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in in_pieces(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for part in slices(texts):
            yield (batch.column(0)[part.start:part.stop], *shingle_sets(texts[part]))


def set_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def unseen(keys: np.ndarray, first: np.ndarray, seen: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """Which sets a task has not met before, and which of their shingles; ``seen`` remembers their keys."""
    new = np.zeros(len(keys), bool)
    new[np.unique(keys, return_index=True)[1]] = True
    new &= np.array([k not in seen for k in keys.tolist()], bool)
    seen.update(keys[new].tolist())
    return new, np.repeat(new, np.diff(first))


def summarise(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_key`` of each document; also rows of common shingles.

    The latter have ``n_shingles`` -1, a shingle as ``set_key`` and the number
    of different sets among some thousand neighbours that share it as ``weight``.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, chunk, seen = ["doc_id", "n_shingles", "set_key", "weight"], [], set()

        def shared() -> pa.RecordBatch:
            value, n = np.unique(np.concatenate(chunk), return_counts=True)
            value, n = value[n > 1].view(np.int64), n[n > 1]
            return pa.RecordBatch.from_arrays(
                [pa.nulls(len(n), pa.int64()), pa.array(np.full(len(n), -1)), pa.array(value), pa.array(n)], names)

        for ids, shingles, first in _sets(batches):
            keys = set_keys(shingles, first)
            chunk.append(shingles[unseen(keys, first, seen)[1]])
            if sum(map(len, chunk)) > CHUNK_SHINGLES:
                yield shared()
                chunk = []
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()), pa.array(np.diff(first)), pa.array(keys), pa.nulls(len(ids), pa.int64())], names)
        if chunk:
            yield shared()

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, n_shingles long, set_key long, weight long")


def commonest(shared: DataFrame, most: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """About ``most`` shingles with the largest summed ``weight``, in ascending order, and these weights.

    The weight that the last of them has is found from the number of shingles
    of each weight, so only the chosen ones leave the executors.  Of those with
    just that weight, a hash picks as many as there is room for.
    """
    total = stored(shared.groupBy("set_key").agg(F.sum("weight").alias("weight")), "shared-shingles")
    sizes = total.groupBy("weight").count().orderBy(F.desc("weight")).toArrow()
    weight, size = (sizes.column(name).to_numpy() for name in ("weight", "count"))
    whole = int(np.searchsorted(np.cumsum(size), most, side="right"))
    chosen = F.lit(True)
    if whole < len(weight):
        room = int((most - size[:whole].sum()) * (1 << 30) // size[whole])
        chosen = (F.col("weight") > int(weight[whole])) | ((F.col("weight") == int(weight[whole])) & (F.pmod(F.xxhash64("set_key"), F.lit(1 << 30)) < room))
    rows = total.where(chosen).toArrow()
    value = rows.column("set_key").to_numpy().view(np.uint64)
    order = np.argsort(value)
    return value[order], rows.column("weight").to_numpy()[order]


def prefixes(docs: DataFrame, common: np.ndarray, weight: np.ndarray) -> DataFrame:
    """``shingle``, ``set_key``, ``n`` and ``step`` for the prefix of every document's set.

    ``common`` holds the most common shingles in ascending order with their
    ``weight``; they come last in the global order, the commonest at the end.
    """
    shared = docs.sparkSession.sparkContext.broadcast((common, weight))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (common, weight), seen = shared.value, set()
        for _, shingles, first in _sets(batches):
            # Copies within a task are merged here, so a hot text leaves each task once.
            keys = set_keys(shingles, first)
            new, of_new = unseen(keys, first, seen)
            keys, shingles, first = keys[new], shingles[of_new], np.concatenate([[0], np.cumsum(np.diff(first)[new])])
            at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
            cost = np.where(common[at] == shingles, weight[at], 0) if len(common) else np.zeros(len(shingles), np.int64)
            n = np.diff(first)
            text_of = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((shingles, cost, text_of))
            shingles, cost = shingles[order], cost[order]
            place = np.arange(len(shingles)) - first[:-1][text_of]
            base = n - -(-n * THRESHOLD_PERCENT // 100) + 1
            met = np.bincount(text_of, cost * (place < base[text_of]), len(n))
            step = np.clip(1 + met // CANDIDATES_PER_STEP, 1, np.minimum(LONGEST_STEP, np.maximum(n - base + 1, 1))).astype(np.int64)
            keep = place < (base + step - 1)[text_of]
            text_of = text_of[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[keep].view(np.int64)), pa.array(keys[text_of]), pa.array(n[text_of]), pa.array(step[text_of])],
                ["shingle", "set_key", "n", "step"])

    return docs.select("doc_id", "text").mapInArrow(apply, "shingle long, set_key long, n long, step long")


def shared_prefixes(rows: DataFrame) -> DataFrame:
    """Each prefix row once, without the shingles that only one set holds.

    Copies are merged first, so a shingle brings its sets together and not
    every document that has one of them.
    """
    everywhere = Window.partitionBy("shingle")
    # Dealt by shingle alone, the rows need no other shuffle to merge copies.
    return (rows.repartition("shingle").distinct().withColumns({"low": F.min("set_key").over(everywhere), "high": F.max("set_key").over(everywhere)})
            .where("low < high").select("shingle", "set_key", "n", "step"))


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose sets reach the threshold, counted exactly."""
    both = (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y")), "b"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                same = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * same >= THRESHOLD_PERCENT * (len(x) + len(y) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "x", "y").mapInArrow(apply, "a long, b long")


def shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_key`` and the packed ``shingles`` of the ``wanted`` sets, each found in the text of its ``doc_id``."""
    few = wanted.count() <= BROADCAST_IDS
    texts = docs.select("doc_id", "text").join(F.broadcast(wanted) if few else wanted, "doc_id").select("set_key", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, shingles, first in _sets(batches):
            own = pa.array([shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
            # An id may be repeated with another text.
            same = pa.array(keys.to_numpy() == set_keys(shingles, first))
            yield pa.RecordBatch.from_arrays([keys, own], ["set_key", "shingles"]).filter(same)

    return stored(texts.mapInArrow(pack, "set_key long, shingles binary"), "candidate-shingles")


# Whether two sets are close enough in size, and how many shingles they must share up to the end of the
# earlier prefix: the rest of that set must make up for what the overlap lacks.
CLOSE = f"100 * least(n_a, n_b) >= {THRESHOLD_PERCENT} * greatest(n_a, n_b)"
OVERLAP = f"ceil({THRESHOLD_PERCENT} * (n_a + n_b) / {100 + THRESHOLD_PERCENT})"
REST = "ceil({0} * n_{1} / 100) - step_{1}"
NEEDED = (f"greatest(least(step_a, step_b), {OVERLAP} - "
          f"greatest({REST.format(THRESHOLD_PERCENT, 'a')}, {REST.format(THRESHOLD_PERCENT, 'b')}))")


def side(prefixes: DataFrame, name: str) -> DataFrame:
    """``prefixes`` as side ``a`` or ``b`` of a join on ``shingle``."""
    return prefixes.withColumnsRenamed({"set_key": name, "n": f"n_{name}", "step": f"step_{name}", "grp": f"g_{name}", "own": f"own_{name}", "open": f"open_{name}"})


def with_prefix_lists(grouped: DataFrame) -> DataFrame:
    """Prefix rows with ``open`` and ``own``, for which every prefix is sorted with its rarest shingles first.

    ``open`` counts the shingles of the set's prefix from this one on, and
    ``own`` is the whole prefix, null for sets of over ``LISTED_SHINGLES``.
    """
    ordered = Window.partitionBy("set_key").orderBy("held", "shingle")
    prefix = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    few = F.col("n") <= LISTED_SHINGLES
    return (grouped.withColumn("held", F.count("*").over(Window.partitionBy("shingle")))
            .withColumns({"open": F.count("*").over(prefix) - F.row_number().over(ordered) + 1,
                          "own": F.collect_list(F.when(few, F.col("shingle"))).over(prefix)})
            .withColumn("own", F.when(few, F.col("own"))).drop("held"))


def further_pairs(listed: DataFrame) -> DataFrame:
    """Pairs (a, b) in different groups that share as many prefix shingles as similar sets must.

    The first shingle that such a pair shares has all the others behind it in
    both prefixes, so two sets only meet where enough of both is left.  Shingles
    that only one group holds are gone from the prefixes, so most sets have too
    few left to meet any other.  Two listed prefixes are compared where they
    first meet and give at most one row; longer ones are compared afterwards,
    once for each pair.
    """
    shared, long = "array_intersect(own_a, own_b)", "(own_a is null or own_b is null)"
    once = f"({long} or (get({shared}, 0) = shingle and size({shared}) >= {NEEDED}))"
    met = stored(side(listed, "a").join(side(listed, "b"), "shingle").where(f"g_a < g_b and {CLOSE} and least(open_a, open_b) >= {NEEDED} and {once}")
                 .selectExpr("a", "b", f"{long} as long", f"{NEEDED} as needed").distinct(), "met-pairs")
    uncounted = met.where("long")
    # One row for each set, so that the joins below make no row for every shingle of a prefix.
    whole = listed.groupBy("set_key").agg(F.collect_list("shingle").alias("prefix"))
    counted = (uncounted.join(whole.withColumnsRenamed({"set_key": "a", "prefix": "x"}), "a").join(whole.withColumnsRenamed({"set_key": "b", "prefix": "y"}), "b")
               .where("size(array_intersect(x, y)) >= needed"))
    return met.where("not long").select("a", "b").unionByName(counted.select("a", "b"))


def merged_groups(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """``set_key`` and ``component`` of all linked sets after more ``links``; only groups that these tie together are searched."""
    if groups is None:
        return connected_components(links, "a", "b").withColumnRenamed("node", "set_key")
    ends = links.select(F.col("a").alias("set_key")).union(links.select("b")).distinct()
    known = stored(groups.unionByName(ends.join(groups, "set_key", "left_anti").withColumn("component", F.col("set_key"))), "known-groups")
    tied = links
    for end in ("a", "b"):
        tied = tied.join(known.withColumnsRenamed({"set_key": end, "component": f"g_{end}"}), end)
    names = connected_components(tied, "g_a", "g_b").select(F.col("node").alias("component"), F.col("component").alias("name"))
    return known.join(names, "component", "left").select("set_key", F.coalesce("name", "component").alias("component"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least 0.75; a component is everything reachable by links and is named
    after its smallest ``doc_id``.  Null and empty texts have no shingles and
    are linked with nothing.  Repeated rows are in one component.
    """
    spark = docs.sparkSession
    summary = stored(summarise(docs), "shingle-sets")
    rows = summary.where("n_shingles >= 0").select("doc_id", "n_shingles", "set_key")
    postings = stored(shared_prefixes(prefixes(docs, *commonest(summary.where("n_shingles < 0")))), "shared-prefixes")
    first = rows.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The similar ones of ``pairs``; only the sets that stand in a pair are made again from their texts."""
        pairs = stored(pairs, f"{name}-pairs")
        keys = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
        return stored(similar(pairs, shingles_of(docs, stored(keys.join(first, "set_key"), f"{name}-keys"))), f"{name}-links")

    def candidates(leaders: DataFrame, grouped: DataFrame) -> DataFrame:
        """Sets ``b`` and leaders ``a`` of other groups with ``met``, the prefix shingles they share, and ``needed``."""
        return (side(leaders, "a").join(side(grouped, "b"), "shingle").where(f"g_a <> g_b and {CLOSE}").groupBy("a", "b")
                .agg(F.count("*").alias("met"), F.min(F.expr(NEEDED)).alias("needed")))

    def regrouped(groups: DataFrame, turn: int) -> DataFrame:
        """Prefixes with the group of their set, without the shingles that only one group holds."""
        grouped = postings.join(groups, "set_key", "left").withColumn("grp", F.coalesce("component", "set_key"))
        split = grouped.groupBy("shingle").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high").select("shingle")
        return stored(grouped.join(split, "shingle").select("shingle", "set_key", "n", "step", "grp"), f"open-prefixes-{turn}")

    grouped, groups = postings.withColumn("grp", F.col("set_key")), None
    for turn in range(LEADER_ROUNDS):
        # Every round draws other leaders, so a set that its first ones missed meets new ones.
        firsts = [F.min_by(F.struct("set_key", "n", "step", "grp"), F.xxhash64(F.lit(turn * LEADERS + k), "set_key")) for k in range(LEADERS)]
        leaders = grouped.groupBy("shingle").agg(F.array_distinct(F.array(*firsts)).alias("l")).select("shingle", F.explode("l").alias("l")).select("shingle", "l.*")
        best = (candidates(leaders, grouped).where("2 * met >= needed")
                .groupBy("b", F.pmod(F.xxhash64("a"), F.lit(LEADERS)).alias("k")).agg(F.max_by("a", "met").alias("a"))
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        groups = stored(merged_groups(groups, linked(best, f"leader-{turn}")), f"groups-{turn}")
        grouped = regrouped(groups, turn)
    groups = stored(merged_groups(groups, linked(further_pairs(with_prefix_lists(grouped)), "further")), "groups")
    named = rows.join(groups, "set_key", "left").withColumn("grp", F.coalesce("component", "set_key"))
    names = named.where("n_shingles > 0").groupBy("grp").agg(F.min("doc_id").alias("least_id"))
    return named.join(names, "grp", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document in the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))
