"""The manifest against a plain recursive one with hashlib."""

from __future__ import annotations

import functools
import hashlib
import zlib

import numpy as np
import pytest

from ledgerlens.llm import manifest
from ledgerlens.llm.sha_states import absorb, as_text, finish, start

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return h(*values)


def grow(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """The root, and for every node its runs up to it with its place in each."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for way, place in zip(ways, at, strict=True):
            way.append((runs[place // 3], place % 3))
        nodes, at = [h(*run) for run in runs], [p // 3 for p in at]
    return nodes[0], ways


def plain(rows: list[tuple]) -> set[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted((r[0], leaf(r[0], r[3], r[2], r[4], r[1]), r) for r in rows if r[3] == s) for s in sources}
    trees = {s: grow([x[1] for x in own]) for s, own in leaves.items()}
    root, tops = grow([trees[s][0] for s in sources])
    out = set()
    for s, top in zip(sources, tops, strict=True):
        for (doc_id, digest, r), way in zip(leaves[s], trees[s][1], strict=True):
            text = r[1].replace("\n", "") if r[1] is not None and zlib.crc32(str(doc_id).encode()) % 2 == 0 else r[1]
            now, siblings = leaf(r[0], r[3], r[2], r[4], text), []
            for run, k in way + top:
                siblings += run[:k] + run[k + 1:]
                now = h(*run[:k], now, *run[k + 1:])
            out.add((doc_id, digest, trees[s][0], root, h(*siblings), now, now == root))
    return out


def test_resumed_states_equal_hashlib():
    digests = np.frombuffer(b"".join(hashlib.sha256(bytes([i])).digest() for i in range(6)), np.uint8).reshape(2, 3, 32)
    state = start(2)
    for k in range(3):
        state = absorb(state, as_text(digests[:, k]))
    assert [d.tobytes().hex() for d in finish(state, np.array([3, 3]))] == [h(*[d.tobytes().hex() for d in run]) for run in digests]


@pytest.mark.parametrize("levels", [2, 8])
def test_manifest_equals_plain_one(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(manifest, "sealed", functools.partial(manifest.sealed, levels=levels))
    rows = [(i, f"line {i}\nnext", "en", "big", 9, "x") for i in range(1, 60)]
    rows += [(100, None, None, None, None, None), (101, "", "", "", 0, ""), (102, "é\n", "fr", "ü", 2, "x"), (103, "same", "en", "Z", 4, "x")]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    assert set(map(tuple, manifest.document_manifest(spark, scratch).collect())) == plain(rows)


def test_repeated_rows_null_ids_and_empty_table(spark, scratch):
    rows = [(1, "a\nb", "en", "s", 3, "x"), (1, "a\nb", "en", "s", 3, "x"), (None, "c", "en", "s", 1, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/some/documents.parquet")
    got = manifest.document_manifest(spark, f"{scratch}/some").collect()
    assert len(got) == 3 and len({r.root for r in got}) == 1
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/documents.parquet")
    assert manifest.document_manifest(spark, f"{scratch}/none").collect() == []
