"""Language identification with naive Bayes over hashed character n-grams.

Training counts every character trigram of the labelled texts in a fixed
number of hash buckets per language.  The resulting log-probability matrix is
a few megabytes whatever the corpus size; it is broadcast, and each batch of
texts is scored by looking its n-grams up in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import id_remainder, read_table, summed_arrays
from .text_arrays import char_table, code_points, slices, sums_by_text

BUCKETS = 1 << 16
UNKNOWN = "und"


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the trigrams centred on each letter, and each text's first one.

    Texts are lower-cased.  Everything that isn't a letter counts as one
    word-boundary character, and n-grams never span two texts.
    """
    cp, offsets = code_points([f" {t.lower()} " for t in texts])
    letter = char_table("isalpha")[cp]
    c = np.where(letter, cp, 0)
    middle = np.flatnonzero(letter)
    h = c[middle - 1] * np.uint32(0x85EBCA6B) + c[middle] * np.uint32(0xC2B2AE35) + c[middle + 1] * np.uint32(0x27D4EB2F)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (h >> np.uint32(16)).astype(np.int64), np.searchsorted(middle, offsets)


def train(labelled: DataFrame, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Languages in code-point order and their log-probability matrix (buckets x languages).

    ``labelled`` has ``text`` and ``lang``; rows in which either is null teach nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            table = pa.table(batch).group_by("lang").aggregate([("text", "list")])
            for lang, texts in zip(table["lang"].to_pylist(), table["text_list"].to_pylist(), strict=True):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for part in slices(texts):
                    total += np.bincount(ngram_buckets(texts[part])[0], minlength=BUCKETS)
        return totals

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = summed_arrays(rows, count, np.int64)
    langs = sorted(counts)
    matrix = np.stack([counts[x] for x in langs], axis=1) + smoothing if langs else np.ones((BUCKETS, 0))
    return langs, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def predict(docs: DataFrame, langs: list[str], log_prob: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    The score is the posterior probability of the predicted language among
    those learned, all equally likely beforehand.  A null text, a text without
    letters, or a model without languages gives ``und`` with score 0.  Equal
    scores go to the language that comes first by code point.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_prob)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])
    names = np.array([*langs, UNKNOWN], object)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            best = np.full(len(texts), len(langs))
            probability = np.zeros(len(texts))
            for part in slices(texts) if langs else ():
                buckets, first = ngram_buckets(texts[part])
                total = sums_by_text(model.value[buckets], first)
                top = total.argmax(axis=1)
                posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                known = first[1:] > first[:-1]
                best[part] = np.where(known, top, len(langs))
                probability[part] = np.where(known, posterior, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(names[best], pa.string()), pa.array(probability)],
                schema=schema)

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the documents of the third fold, which teach nothing.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    langs, log_prob = train(docs.where(id_remainder(3) != 1))
    return predict(docs, langs, log_prob).select(
        "doc_id", F.coalesce(id_remainder(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")
