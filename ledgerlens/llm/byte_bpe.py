"""Byte-level BPE: texts to token ids and back, with the merges of an existing vocabulary.

A word's symbols form a doubly linked list.  A priority queue holds the rank
and place of every pair that can be merged; entries whose pair has changed
since are skipped.  Words repeat, so each worker keeps the ids of recent ones.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from .tables import read_table

CACHED_WORDS = 1 << 19
VOCABULARY_FILE = "byte_bpe_50k.json"
# The split pattern of GPT-2 style vocabularies.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# A space that doesn't start a word: more white space or the end follows.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary, and the byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe(dict):
    """Encoder and decoder; as a dict it maps each word seen lately to its ids, packed as bytes.

    Texts are first cut before every space that starts a word, which is always
    a word boundary of the pattern too; the pattern then only splits pieces
    that aren't known yet.
    """

    def __init__(self, definition: str):
        super().__init__()
        data = json.loads(definition)
        vocab, added = data["model"]["vocab"], data["added_tokens"]
        letters = byte_letters()
        ids = {bytes(letters[c] for c in piece): i for piece, i in vocab.items()}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.ranks, self.products = {}, []
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[vocab[left] << 32 | vocab[right]] = rank
            self.products.append(vocab[left + right])
        self.special = {t["content"]: t["id"] for t in added}
        self.pieces = {i: piece for piece, i in ids.items()} | {t["id"]: t["content"].encode() for t in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if added else None
        self.words: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        """The packed ids of a space and ``piece``."""
        self[piece] = ids = self.split_and_merge(f" {piece}")
        return ids

    def split_and_merge(self, text: str) -> bytes:
        out = []
        for word in WORDS.findall(text):
            ids = self.words.get(word)
            if ids is None:
                ids = self.words[word] = array("I", self.merged([self.byte_ids[b] for b in word.encode()])).tobytes()
            out.append(ids)
        return b"".join(out)

    def merged(self, symbols: list[int]) -> list[int]:
        """``symbols`` after all merges, the lowest rank first and from left to right."""
        find, n = self.ranks.get, len(symbols)
        queue = []
        for i in range(n - 1):
            rank = find(symbols[i] << 32 | symbols[i + 1])
            if rank is not None:
                queue.append(rank * n + i)
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            rank, i = divmod(heappop(queue), n)
            j = after[i]
            if j >= n or symbols[i] < 0 or find(symbols[i] << 32 | symbols[j]) != rank:
                continue
            symbols[i] = product = self.products[rank]
            symbols[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                rank = find(product << 32 | symbols[k])
                if rank is not None:
                    heappush(queue, rank * n + i)
            h = before[i]
            if h >= 0:
                rank = find(symbols[h] << 32 | product)
                if rank is not None:
                    heappush(queue, rank * n + h)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> list[int]:
        for cache in (self, self.words):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        if self.split_special and any(s in text for s in self.special):
            parts = self.split_special.split(text)
            return [i for p in parts for i in ([self.special[p]] if p in self.special else self.encode_plain(p))]
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> list[int]:
        if LOOSE_SPACE.search(text):
            packed = self.split_and_merge(text)
        else:
            first, *rest = text.split(" ")
            packed = self.split_and_merge(first) + b"".join(map(self.__getitem__, rest))
        return array("I", packed).tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> ByteBpe:
    """One tokenizer per worker process and vocabulary."""
    return ByteBpe(definition)


def encode_documents(docs: DataFrame, definition: str, with_ids: bool = False) -> DataFrame:
    """Token counts and digests of every text's ids and of the text decoded from them.

    ``definition`` is the JSON text of the vocabulary file.  A null text counts
    as empty: no tokens, and the digests of empty strings.  ``with_ids`` adds
    the ids themselves as ``token_ids``.  Rows are independent of each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    schema = pa.schema(fields + [("token_ids", pa.list_(pa.int32()))] * with_ids)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(shared.value)
        names = {i: str(i) for i in bpe.pieces}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for text in part.column("text").to_pylist():
                    ids = bpe.encode(text or "")
                    row = (len(ids), sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                           sha256(bpe.decode(ids).encode()).hexdigest())
                    rows.append((*row, ids) if with_ids else row)
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), list(schema)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *columns], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids)


def vocabulary(folder: str | None = None) -> str:
    """The vocabulary definition in ``folder``, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count, id digest and decoded-text digest of every document."""
    return encode_documents(read_table(spark, base_dir, "documents"), vocabulary())
