"""Domain relevance as the difference of two language models' losses.

A target model learns from documents known to be wanted, a background model
from all others.  Both are word-bigram models that share one vocabulary, the
same smoothing and the same total mass, so that a document's loss per word
under one can be compared with its loss under the other.  Documents with a
negative difference read more like the target.

Every word and word pair has a count of its own.  Documents are dealt into
blocks, and each block sends its distinct words and pairs, sorted and cut into
ranges, to where the counts of all blocks are added up.  The totals come back
in the same order.  A pair that stands in every document is therefore sent
once for each block, and no process holds the whole table.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, stored
from .text_arrays import char_table, code_points, hash_spans, mix, slices, spans, sums_by_text

BLOCK_CHARS, BLOCKS_PER_RANGE = 1 << 23, 2
KINDS = np.arange(3, dtype=np.uint64)[:, None]  # word, predecessor, pair


def word_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every word, its predecessor and the two together, in three rows, and each text's first word.

    Words are runs of letters or digits of the lower-cased text.  The first
    word of a text follows a start mark.  The lowest two bits of a key tell its
    kind, the others are a hash.
    """
    keys, n = [np.zeros((3, 0), np.uint64)], [np.zeros(1, np.int64)]
    for part in slices(texts):
        cp, offsets = code_points([t.lower() for t in texts[part]])
        starts, ends, first = spans(char_table("isalnum")[cp].astype(np.int8), offsets)
        word = hash_spans(cp, starts, ends)
        before = np.roll(word, 1)
        before[first[:-1][first[:-1] < len(word)]] = 0
        keys.append(np.stack([word, before, mix(before * np.uint64(3) + word)]) & ~np.uint64(3) | KINDS)
        n.append(np.diff(first))
    return np.concatenate(keys, axis=1), np.cumsum(np.concatenate(n))


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as the first one and the gaps between them, each gap in as few bytes as the widest needs."""
    gaps = np.diff(keys)
    width = max(1, -(-int(gaps.max(initial=0)).bit_length() // 8))
    return keys[:1].tobytes() + bytes([width]) + gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked_keys(data: bytes) -> np.ndarray:
    """The keys that :func:`packed_keys` packed."""
    width, gaps = data[8], np.frombuffer(data, np.uint8, offset=9)
    wide = np.zeros((len(gaps) // width, 8), np.uint8)
    wide[:, :width] = gaps.reshape(-1, width)
    return np.cumsum(np.concatenate([np.frombuffer(data, "<u8", 1), wide.view("<u8").ravel()]), dtype=np.uint64)


def packed(counts: np.ndarray) -> bytes:
    """Counts of both models, two rows, as compressed bytes."""
    return zlib.compress(counts.astype(np.int64).tobytes(), 1)


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    """The counts in all rows of ``column``, one after the other."""
    parts = [np.frombuffer(zlib.decompress(c), np.int64).reshape(2, -1) for c in column.to_pylist()]
    return np.concatenate([np.zeros((2, 0), np.int64), *parts], axis=1)


def in_blocks(docs: DataFrame, targets: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with the ``block`` of each document, and the number of blocks.

    The ids of ``targets`` are dealt to the same blocks as rows of their own,
    marked ``is_target``, so that the texts need not be joined with them first.
    """
    n = 1 + (docs.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS
    block = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(n)).alias("block")
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.lit(False).alias("is_target"), block)
    return rows.unionByName(targets.select(F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_target"), block)), n


def texts_and_targets(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a block and whether each is a target."""
    docs, targets = block.filter(pc.invert(block["is_target"])), block.filter(block["is_target"])
    return docs, pc.is_in(docs["doc_id"], value_set=targets["doc_id"].combine_chunks(), skip_nulls=True).to_numpy()


def count_words(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Word and pair counts of both models; the target one learns from the documents whose ``doc_id`` is in ``targets``.

    For each block of documents and each range of keys there is a row with the
    total ``counts`` of the block's keys in ascending order.  Rows without a
    block have a range's number of different words and both models' ``mass``.
    """
    blocks, n_blocks = in_blocks(docs, targets)
    ranges = 1 + n_blocks // BLOCKS_PER_RANGE

    def ask(block: pa.Table) -> pa.Table:
        number = block["block"][0].as_py()
        block, is_target = texts_and_targets(block)
        keys, first = word_keys([t or "" for t in block["text"].to_pylist()])
        wanted = np.repeat(is_target.astype(float), np.diff(first))
        key, inverse, n = np.unique(keys, return_inverse=True, return_counts=True)
        target = np.bincount(inverse.ravel(), np.tile(wanted, 3), len(key))
        cut = np.searchsorted((key >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
        rows = [(r, a, b) for r, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if a < b]
        return pa.table({
            "block": pa.array([number] * len(rows), pa.int64()), "range": pa.array([r for r, _, _ in rows], pa.int64()),
            "keys": pa.array([packed_keys(key[a:b]) for _, a, b in rows], pa.binary()),
            "counts": pa.array([packed(np.stack([n[a:b] - target[a:b], target[a:b]])) for _, a, b in rows], pa.binary())})

    def add(asked: pa.Table) -> pa.Table:
        keys = [unpacked_keys(k) for k in asked["keys"].to_pylist()]
        key, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.stack([np.bincount(inverse, c, len(key)) for c in unpacked(asked["counts"])])
        words = key & np.uint64(3) == 0
        ends = np.cumsum([len(k) for k in keys])
        answers = [packed(total[:, inverse[end - len(k):end]]) for k, end in zip(keys, ends, strict=True)]
        none = [None] * len(keys)
        return pa.table({
            "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()), "range": pa.array([asked["range"][0].as_py()] * (len(keys) + 1), pa.int64()),
            "counts": pa.array([*answers, None], pa.binary()), "n_words": pa.array([*none, int(words.sum())], pa.int64()),
            "mass": pa.array([*none, total[:, words].sum(axis=1).astype(np.int64).tolist()], pa.list_(pa.int64()))})

    asked = blocks.groupBy("block").applyInArrow(ask, "block long, range long, keys binary, counts binary")
    return stored(asked.groupBy("range").applyInArrow(add, "block long, range long, counts binary, n_words long, mass array<long>"), "word-counts")


def score_documents(docs: DataFrame, targets: DataFrame, counts: DataFrame, discount: float = 0.5) -> DataFrame:
    """Losses in nats per word under both models and their difference, target less background.

    ``counts`` are those of the same ``docs`` and ``targets``.  A document's own words are
    taken out of the model that learned from it, so that target documents have
    no advantage.  The larger model's counts are scaled down to the mass of the
    smaller.  Texts that are null or have no word get 0 words and null losses.
    """
    vocabulary, *mass = counts.agg(F.sum("n_words"), *[F.sum(F.col("mass")[k]) for k in range(2)]).first()
    vocabulary, mass = vocabulary or 1, [max(1, m or 0) for m in mass]

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        block, is_target = texts_and_targets(block)
        keys, first = word_keys([t or "" for t in block["text"].to_pylist()])
        n = np.diff(first)
        text_of = np.repeat(np.arange(len(n)), n)
        learned = is_target.astype(int)[text_of]
        key, at = np.unique(keys, return_inverse=True)
        at = at.reshape(keys.shape)
        _, inverse, own = np.unique(text_of * len(key) + at, return_inverse=True, return_counts=True)
        own = own[inverse.reshape(keys.shape)]
        total = unpacked(answers.sort_by("range")["counts"])
        out = []
        for k in range(2):
            scale = min(mass) / mass[k]
            words, left, pairs = (total[k][at] - own * (learned == k)) * scale
            base = (words + discount) / (mass[k] * scale + discount * vocabulary)
            trust = left / (left + 20)
            p = (1 - trust) * base + trust * pairs / np.where(left > 0, left, 1)
            out.append(sums_by_text(-np.log(p), first) / np.maximum(n, 1))
        columns = [pa.array(x, mask=n == 0) for x in (out[1], out[0], out[1] - out[0])]
        return pa.table([block["doc_id"].cast(pa.int64()), pa.array(n), *columns],
                        ["doc_id", "n_words", "target_loss", "background_loss", "loss_difference"])

    return (in_blocks(docs, targets)[0].groupBy("block").cogroup(counts.where("block is not null").select("block", "range", "counts").groupBy("block"))
            .applyInArrow(score, "doc_id long, n_words long, target_loss double, background_loss double, loss_difference double"))


def document_relevance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each document reads like those labelled good and harmless, rather than like the rest."""
    wanted = read_table(spark, base_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    docs = read_table(spark, base_dir, "documents")
    return score_documents(docs, wanted, count_words(docs, wanted))
