"""A Merkle manifest of a dataset whose parents keep their hash states.

Every row is a leaf.  Runs of three nodes are hashed into their parent, source
by source, and the sources' roots likewise into one root.  While a parent is
hashed, the state before each child is copied.  A changed row is checked by
resuming that state with the new digest and the siblings to its right; what
stands to the left is already in the state.

Leaves are numbered in the order of their source.  Aligned spans of them are
subtrees that separate tasks build, many small ones at a time; the spans' tops
are the next round's leaves.  Only the number of rows and the size of the
largest tree come back to the program between rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .sha_states import absorb, as_text, finish, start
from .tables import DOCUMENT_COLUMNS, read_table, stored

CHILDREN, SPAN_LEVELS = 3, 8
#: A node's way up by one level: its place among ``size`` children, the parent's state before it, its siblings.
STEP = np.dtype([("slot", "u1"), ("size", "u1"), ("state", "<u4", 8), ("others", "u1", (CHILDREN - 1, 32))])


def digests_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Binary digests as rows of 32 bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def binary_rows(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``data``, ``lengths`` bytes each, as binary values."""
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes())])


def parents(digests: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digest of each run of children and its steps, for every child.

    Run ``i`` has the ``size[i]`` rows of ``digests`` from ``first[i]`` on.
    """
    steps = np.zeros(len(digests), STEP)
    state = start(len(first))
    for k in range(CHILDREN):
        has = np.flatnonzero(size > k)
        child = first[has] + k
        steps["slot"][child], steps["size"][child], steps["state"][child] = k, size[has], state[:, has].T
        for j in set(range(CHILDREN)) - {k}:
            both = has[size[has] > j]
            steps["others"][first[both] + k, j - (j > k)] = digests[first[both] + j]
        if len(has):
            state[:, has] = absorb(state[:, has], as_text(digests[child]))
    return finish(state, size), steps


def subtrees(nodes: pa.Table, levels: int) -> pa.Table:
    """Each node with its ``path`` to the top of its span, ``levels`` up, and that ``top``; ``nodes`` has whole spans only."""
    nodes = nodes.sort_by([("tree", "ascending"), ("pos", "ascending")])
    tree = nodes["tree"].to_numpy()
    place, left, digests = nodes["pos"].to_numpy(), nodes["size"].to_numpy(), digests_of(nodes["digest"])
    tree = np.concatenate([[0], np.cumsum(tree[1:] != tree[:-1])])
    at, path = np.arange(len(tree)), np.zeros((len(tree), levels), STEP)
    for level in range(levels):
        # A tree with one node left is finished; its node stays as it is.
        above = np.where(left > 1, place // CHILDREN, place)
        new = np.concatenate([[True], (tree[1:] != tree[:-1]) | (above[1:] != above[:-1])])
        first = np.flatnonzero(new)
        size, climbing = np.diff(np.append(first, len(tree))), left[first] > 1
        if not climbing.any():
            break
        top, steps = parents(digests, first[climbing], size[climbing])
        path[:, level] = steps[at]
        digests = digests[first]
        digests[climbing] = top
        at = (np.cumsum(new) - 1)[at]
        tree, place, left = tree[first], above[first], -(-left[first] // CHILDREN)
    used = path["size"] > 0
    return (nodes.append_column("path", binary_rows(path[used], used.sum(axis=1) * STEP.itemsize))
            .append_column("top", binary_rows(digests[at], np.full(len(at), 32))))


def fold(digests: np.ndarray, paths: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The roots that ``digests`` lead to along their paths, and the digests of all siblings on the way."""
    steps, n = np.frombuffer(b"".join(paths), STEP), np.array([len(p) // STEP.itemsize for p in paths], np.int64)
    begin, digests, proof, blocks = np.cumsum(n) - n, digests.copy(), start(len(n)), np.zeros(len(n), np.int64)
    for level in range(max(n, default=0)):
        rows = np.flatnonzero(n > level)
        step = steps[begin[rows] + level]
        state = absorb(step["state"].T, as_text(digests[rows]))
        for k in range(CHILDREN - 1):
            sibling = np.flatnonzero(step["size"] > k + 1)
            text = as_text(step["others"][sibling, k])
            proof[:, rows[sibling]] = absorb(proof[:, rows[sibling]], text)
            right = step["slot"][sibling] <= k
            state[:, sibling[right]] = absorb(state[:, sibling[right]], text[:, right])
        blocks[rows] += step["size"] - 1
        digests[rows] = finish(state, step["size"])
    return digests, finish(proof, blocks)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place ``pos`` in their ``tree``, by ``order``, and the tree's ``size``.

    Rows are sorted across all tasks.  A tree that spans several tasks
    continues counting where the task before ended.
    """
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("at", F.monotonically_increasing_id()), "manifest-order").withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    runs = (rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
            .select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                    F.sum("n").over(tree).alias("size")))
    return rows.join(runs, ["tree", "part"]).withColumn("pos", F.expr("at + shift")).drop("at", "part", "shift")


def climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the ``path`` from each to the ``top`` of its tree, found in rounds of ``levels`` levels."""
    width = CHILDREN ** levels
    n, largest = nodes.agg(F.count("*"), F.max("size")).first()
    span = F.expr(f"pos div {width}")
    spans = nodes.groupBy(F.pmod(F.xxhash64("tree", span), F.lit(1 + n // width)).alias("bucket"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    low = stored(spans.applyInArrow(lambda rows: subtrees(rows, levels), f"{fields}, path binary, top binary"), "manifest-spans")
    if (largest or 0) <= width:
        return low
    upper = climbed(low.where(f"pos % {width} = 0").select("tree", span.alias("pos"), F.expr(f"(size + {width - 1}) div {width}").alias("size"), F.col("top").alias("digest")), levels)
    upper = upper.select("tree", F.col("pos").alias("span"), F.col("path").alias("further"), F.col("top").alias("peak"))
    return (low.withColumn("span", span).join(upper, ["tree", "span"])
            .withColumns({"path": F.concat("path", "further"), "top": F.col("peak")}).select(*low.columns))


def leaf(**values: Column) -> Column:
    """The binary digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values.values()]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def sealed(leaves: DataFrame, levels: int = SPAN_LEVELS) -> DataFrame:
    """``leaves`` with their ``subroot``, the dataset's ``root`` and the ``path`` from each leaf to it.

    ``leaves`` has ``source``, ``doc_id`` and the binary ``digest``; other
    columns are kept.  Null sources are a source of their own, the first one.
    Rows with the same id stand in the order of their digests, and a null id
    stands first.  A single leaf is its own root; an empty table stays empty.
    One task builds spans of 3 to the power of ``levels`` leaves at least.
    """
    # A mark before the name keeps a null source apart from an empty one, and in front of it.
    trees = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    rows = climbed(numbered(trees, "doc_id", "digest"), levels)
    subroots = rows.where("pos = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    upper = climbed(numbered(subroots, "name"), levels).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("further"), F.col("top").alias("root"))
    return rows.join(upper, "tree").withColumn("path", F.concat("path", "further")).drop("further", "tree", "pos", "size", "top")


def folded(rows: DataFrame, digest: str) -> DataFrame:
    """``rows`` with the ``folded_root`` that the digest in column ``digest`` leads to, and ``proof``, its siblings' digest."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                roots, proofs = fold(digests_of(batch.column(digest)), batch.column("path").to_pylist())
                size = np.full(batch.num_rows, 32)
                yield pa.RecordBatch.from_arrays([*batch.columns, binary_rows(roots, size), binary_rows(proofs, size)],
                                                 [*batch.schema.names, "folded_root", "proof"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(apply, f"{fields}, folded_root binary, proof binary")


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of the ``documents`` table, and whether each row still leads to its root.

    Documents whose id has an even CRC-32 are checked as if their line breaks
    had been lost, so only those without any are verified.
    """
    docs = read_table(spark, base_dir, "documents")
    columns = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    after = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select(*DOCUMENT_COLUMNS).select("doc_id", "source", leaf(**columns).alias("digest"), leaf(**(columns | {"text": after})).alias("found"))
    rows = folded(sealed(stored(leaves, "manifest-leaves")), "found")
    hexed = {n: F.lower(F.hex(c)).alias(n) for n, c in
             {"leaf": "digest", "subroot": "subroot", "root": "root", "proof_sha256": "proof", "folded_root": "folded_root"}.items()}
    return rows.select("doc_id", *hexed.values(), (F.col("folded_root") == F.col("root")).alias("verified"))
