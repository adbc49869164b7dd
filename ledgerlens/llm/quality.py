"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives every word bucket a fixed sparse random vector; a word's
context vector is the sum of the random vectors of its neighbours over the
whole corpus.  A document is the mean context vector of its tokens, once for
the words and once for their shapes (capitals, symbol runs, repetition).  A
two-layer network on these features is trained in numpy and its probabilities
are calibrated with a temperature on examples it wasn't trained on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import id_remainder, read_table, stored, summed_arrays
from .text_arrays import char_table, code_points, hash_spans, in_pieces, slices, spans, sums_by_text

WORD_BUCKETS, SHAPES, DIMENSIONS = 1 << 13, 16, 32
BUCKETS = WORD_BUCKETS + SHAPES
SHAPE_NAMES = ("lower", "title", "capitals", "symbol", "symbols")
MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3


def random_index(seed: int = 7, ones: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The non-zero places and signs of every bucket's sparse random vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, DIMENSIONS, (BUCKETS, ones)), rng.choice([-1.0, 1.0], (BUCKETS, ones))


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word bucket and shape bucket of every token, and each text's first token.

    Tokens are runs of letters and digits, or of other visible characters.
    Words are hashed without regard to capitals in ASCII; the shape also tells
    whether the token repeats the one before.
    """
    cp, offsets = code_points(texts)
    kind = np.where(char_table("isalnum")[cp], 1, np.where(char_table("isspace")[cp], 0, 2)).astype(np.int8)
    starts, ends, first = spans(kind, offsets)
    capital = char_table("isupper")[cp]
    capitals = np.concatenate([[0], np.cumsum(capital)])
    length, capitals = ends - starts, capitals[ends] - capitals[starts]
    h = hash_spans(np.where((cp >= 65) & (cp <= 90), cp + 32, cp), starts, ends)
    again = np.zeros(len(h), bool)
    again[1:] = h[1:] == h[:-1]
    shape = np.where(kind[starts] == 2, np.where(length > 1, 4, 3),
                     np.where(capitals == 0, 0, np.where((capitals == length) & (length > 1), 2, 1)))
    shape = WORD_BUCKETS + shape + len(SHAPE_NAMES) * again
    return (h >> np.uint64(64 - 13)).astype(np.int64), shape, first


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit context vectors of all buckets, from every text of ``docs`` (two neighbours each side)."""
    places, signs = random_index()

    def count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        total = np.zeros(BUCKETS * DIMENSIONS)
        for batch in in_pieces(batches):
            texts = [t for t in batch.column("text").to_pylist() if t]
            for part in slices(texts):
                word, shape, first = tokens(texts[part])
                text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for step in (1, 2):
                    together = text_of[step:] == text_of[:-step]
                    for a, b in ((slice(step, None), slice(None, -step)), (slice(None, -step), slice(step, None))):
                        for own, other in ((word, word), (shape, shape)):
                            near = other[b][together]
                            at = own[a][together][:, None] * DIMENSIONS + places[near]
                            total += np.bincount(at.ravel(), signs[near].ravel(), len(total))
        return {"vectors": total}

    vectors = summed_arrays(docs.select("text"), count, np.float32).get("vectors", np.zeros(BUCKETS * DIMENSIONS))
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and the pooled ``features`` of every text; a null text counts as empty, all zeros."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            out = np.zeros((len(texts), 2 * DIMENSIONS + 1), np.float32)
            for part in slices(texts):
                word, shape, first = tokens(texts[part])
                n = np.diff(first)[:, None]
                for k, bucket in enumerate((word, shape)):
                    total = sums_by_text(shared.value[bucket], first)
                    out[part, k * DIMENSIONS:(k + 1) * DIMENSIONS] = total / np.maximum(n, 1)
                out[part, -1:] = np.log1p(n) / 10
            features = pa.ListArray.from_arrays(np.arange(0, out.size + 1, out.shape[1], dtype=np.int32), out.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), features], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(pool, "doc_id long, features array<float>")


class Network:
    """One hidden layer and a logistic output, trained by Adam on mini-batches."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-6, 1.0
        fold = rng.random(len(y)) < 0.2
        fit, hold = (~fold, fold) if len(set(y[~fold])) == 2 and fold.any() else (np.ones(len(y), bool),) * 2
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        x_fit, y_fit, step = (x[fit] - self.mean) / self.scale, y[fit], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(y_fit)), max(1, len(y_fit) // 128)):
                step += 1
                for i, g in enumerate(self._gradient(x_fit[rows], y_fit[rows])):
                    m, v = moments[i] = (0.9 * moments[i][0] + 0.1 * g, 0.999 * moments[i][1] + 0.001 * g * g)
                    self.weights[i] = self.weights[i] - 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        z, y_hold = self.logits(x[hold]), y[hold]
        losses = {t: np.logaddexp(0, np.where(y_hold == 1, -z, z) / t).mean() for t in np.geomspace(0.25, 8, 41)}
        self.temperature = min(losses, key=losses.get)

    def _gradient(self, x: np.ndarray, y: np.ndarray, decay: float = 1e-4) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.weights
        h = np.maximum(x @ w1 + b1, 0)
        d = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30))) - y) / len(y)
        dh = np.outer(d, w2) * (h > 0)
        return [x.T @ dh + decay * w1, dh.sum(axis=0), h.T @ d + decay * w2, np.array([d.sum()])]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(features: DataFrame, labels: DataFrame) -> Network | None:
    """A network fitted on at most ``MAX_TRAINING_ROWS`` labelled rows, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality``.  Without any labelled row there is no network.
    """
    rows = (features.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS).select("features", "quality").toPandas())
    return Network(np.stack(rows["features"]).astype(float), rows["quality"].to_numpy(float)) if len(rows) else None


def score(features: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id``, the probability of good quality as ``score``, and ``predicted``; 0.5 without a network."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack(batch.column("features").to_numpy(zero_copy_only=False)).astype(float) if batch.num_rows else None
            p = network.probabilities(x) if network and batch.num_rows else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(p), pa.array((p >= THRESHOLD).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return features.mapInArrow(apply, "doc_id long, score double, predicted int")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every row of ``docs``, learned from the rows of ``labels`` outside the held-out fold.

    Documents whose id falls in fold 0 of 5 are never learned from and carry ``held_out``.
    """
    features = stored(document_vectors(docs, word_vectors(docs)), "quality-features")
    network = train(features, labels.where(id_remainder(5) != 0))
    held_out = F.coalesce(id_remainder(5) == 0, F.lit(False))
    return score(features, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document in the ``documents`` table."""
    return score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
