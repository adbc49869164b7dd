"""Texts as numpy arrays of code points, so whole batches are processed without a Python loop.

A slice of texts is laid out as one array of code points plus the offset of
each text.  Words are found by comparing neighbouring characters, and every
word gets a 64-bit hash from prefix sums of a polynomial.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_CHARS = 1 << 18
PIECE_ROWS = 512
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def in_pieces(batches: Iterator[pa.RecordBatch], rows: int = PIECE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts at a time become Python strings."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def slices(texts: Sequence[str], max_chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of about ``max_chars`` characters; a longer text is a slice of its own."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        if i > start and chars + len(text) > max_chars:
            yield slice(start, i)
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of ``texts`` in one array, and the ``len(texts) + 1`` text offsets."""
    cp = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return cp, offsets


@lru_cache(maxsize=8)
def char_table(test: str) -> np.ndarray:
    """For every code point, whether ``str.<test>()`` holds, as booleans."""
    method = getattr(str, test)
    return np.fromiter((method(chr(c)) for c in range(0x110000)), bool, 0x110000)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA24BAED4963EE407)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def hash_spans(cp: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the characters in each span ``[start, end)`` of ``cp``."""
    size = max(SLICE_CHARS * 2, 1 << int(len(cp) + 1).bit_length())
    chars = (cp.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    chars ^= chars >> np.uint64(31)
    total = np.zeros(len(cp) + 1, np.uint64)
    np.cumsum(chars * _powers(_BASE, size)[: len(cp)], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_BASE_INVERSE, size)[starts])


def spans(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of equal non-zero ``kind`` that don't cross a text boundary.

    Returns the run starts, the run ends and, for each text, the offset of its first run.
    """
    if not len(kind):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    edge = np.ones(len(kind) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    keep = kind[starts] != 0
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(starts, offsets)


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's range ``first[i]:first[i + 1]``; empty ranges give 0."""
    total = np.zeros((len(first) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(first[1:] > first[:-1])
    if len(full):
        total[full] = np.add.reduceat(values, first[full], axis=0, dtype=np.float64)
    return total
