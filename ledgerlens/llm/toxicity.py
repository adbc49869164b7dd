"""Toxicity from a learned lexicon that also catches misspelled and inflected terms.

The lexicon's trie is intersected with Levenshtein automata: the result is one
deterministic automaton that accepts every word within the allowed edits of a
term.  All words of a batch walk through it together in numpy.  A term inside
quotation marks or after a word of reporting counts less than one used
directly, and a logistic model turns a document's hits into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import id_remainder, read_table, stored
from .text_arrays import char_table, code_points, in_pieces, slices, spans

MAX_TRAINING_ROWS = 12_000
THRESHOLD = 0.3
CONTEXT_CHARS = 60
QUOTED_WEIGHT = 0.25
OPENING, CLOSING = "\"“„«", "\"”“»"
REPORTING = re.compile(
    r"\b(said|says|called|wrote|quote|quoted|word|words|term|insult|dit|appelle|mot|sagte|nannte|wort|dijo|llama|palabra)\W+(\w+\W+){0,2}$")


@dataclass(frozen=True)
class Term:
    """A lexicon entry: a whole word, or the stem of inflected words."""

    text: str
    stem: bool = False

    @property
    def edits(self) -> int:
        """Misspellings allowed: short terms and stems resemble too many ordinary words."""
        return int(len(self.text) >= (7 if self.stem else 5))


def word_forms(text: str) -> Column:
    """The distinct words of a text in lower case, and the beginnings of 4 to 8 letters of longer ones, marked ``*``."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), 1))

    def forms(word: Column) -> Column:
        lengths = F.filter(F.sequence(F.lit(4), F.lit(8)), lambda n: n < F.char_length(word))
        return F.concat(F.array(word), F.transform(lengths, lambda n: F.concat(F.substring(word, 1, n), F.lit("*"))))

    return F.array_distinct(F.flatten(F.transform(words, forms)))


def learn_terms(sample: DataFrame, least_ratio: float = 25.0) -> list[Term]:
    """Terms that mark toxic documents; ``sample`` has ``row``, ``text`` and ``toxic``.

    Candidates are words and word beginnings that are far likelier in toxic
    documents than in others.  Spark counts them, so that only the candidates and
    the toxic documents they stand in are brought here.  Terms are added while
    they explain toxic documents that have fewer than three terms so far.
    Without documents of both kinds there are none.
    """
    toxic, clean = (n or 0 for n in sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    if not toxic or not clean:
        return []
    least = max(2, toxic // 200)
    forms = sample.select("row", "toxic", F.explode(word_forms("text")).alias("form"))
    marks = (forms.groupBy("form").agg(F.sum("toxic").alias("n"), F.sum(1 - F.col("toxic")).alias("elsewhere"))
             .where((F.col("n") >= least) & (F.col("n") * (clean / toxic) / (F.col("elsewhere") + 0.5) >= least_ratio)))
    found = forms.where("toxic = 1").join(marks, "form").groupBy("form").agg(F.collect_list("row").alias("rows")).collect()
    where, seen, terms = {r.form: set(r.rows) for r in found}, Counter(), []
    while where:
        best = max(where, key=lambda t: (len(where[t]), t[-1] != "*", len(t), t))
        terms.append(Term(best.rstrip("*"), best[-1] == "*"))
        seen.update(where.pop(best))
        where = {t: left for t, rows in where.items() if len(left := {r for r in rows if seen[r] < 3}) >= least}
    return terms


@dataclass
class Automaton:
    """Transitions by state and letter class; ``at_end`` and ``within`` tell what a state accepts.

    Accepted values are 0 for nothing, 1 for a misspelled and 2 for an exact
    term.  State 0 is dead and state 1 is the start.
    """

    letters: str
    steps: np.ndarray
    at_end: np.ndarray
    within: np.ndarray
    classes: np.ndarray = field(init=False)

    def __post_init__(self):
        self.classes = np.zeros(0x110000, np.uint32)
        for i, c in enumerate(self.letters):
            self.classes[ord(c)] = i + 1


def build_automaton(terms: list[Term]) -> Automaton:
    """Intersect the trie of ``terms`` with the Levenshtein automata of their edits."""
    children: list[dict[str, int]] = [{}]
    accepts: list[list[tuple[int, bool]]] = [[]]
    reach = [0]
    for term in terms:
        node = 0
        for c in (*term.text, None):
            reach[node] = max(reach[node], term.edits)
            if c is None:
                accepts[node].append((term.edits, term.stem))
            elif c not in children[node]:
                children[node][c] = len(children)
                node = len(children)
                children.append({})
                accepts.append([])
                reach.append(0)
            else:
                node = children[node][c]

    def closed(places: dict[int, int]) -> frozenset:
        """Add the places reached by leaving out letters, each with its fewest edits."""
        queue = list(places.items())
        while queue:
            node, edits = queue.pop()
            for child in children[node].values():
                if edits < reach[child] and places.get(child, 9) > edits + 1:
                    places[child] = edits + 1
                    queue.append((child, edits + 1))
        return frozenset(places.items())

    def step(state: frozenset, letter: str | None) -> frozenset:
        places: dict[int, int] = {}
        for node, edits in state:
            if edits < reach[node]:
                places[node] = min(places.get(node, 9), edits + 1)
            for c, child in children[node].items():
                now = edits + (c != letter)
                if now <= reach[child]:
                    places[child] = min(places.get(child, 9), now)
        return closed(places)

    letters = "".join(sorted({c for t in terms for c in t.text}))
    numbers = {frozenset(): 0, closed({0: 0}): 1}
    steps, order = [np.zeros(len(letters) + 1, np.int32)], list(numbers)
    while len(steps) < len(order):
        row = []
        for letter in (None, *letters):
            after = step(order[len(steps)], letter)
            if after not in numbers:
                numbers[after] = len(order)
                order.append(after)
            row.append(numbers[after])
        steps.append(np.array(row, np.int32))

    def accepted(state: frozenset, stem: bool) -> int:
        return max((2 if e == 0 else 1 for node, e in state for most, s in accepts[node] if s == stem and e <= most), default=0)

    return Automaton(letters, np.stack(steps), np.array([accepted(s, False) for s in order], np.uint8),
                     np.array([accepted(s, True) for s in order], np.uint8))


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of lower-cased texts, the bounds of their words and each text's first word."""
    cp, offsets = code_points(texts)
    return (cp, *spans(char_table("isalnum")[cp].astype(np.int8), offsets))


def matches(automaton: Automaton, cp: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word 0, 1 (misspelled term) or 2 (exact term)."""
    classes, found = automaton.classes[cp], np.zeros(len(starts), np.uint8)
    active, state, place = np.arange(len(starts)), np.ones(len(starts), np.int32), starts.copy()
    while len(active):
        state = automaton.steps[state, classes[place]]
        place = place + 1
        over = place == ends[active]
        found[active] = np.maximum(found[active], np.maximum(automaton.within[state], automaton.at_end[state] * over))
        keep = (state != 0) & ~over
        active, state, place = active[keep], state[keep], place[keep]
    return found


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the term at ``start:end`` is quoted or reported, judged from the characters around it."""
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    opened = max(before.rfind(c) for c in OPENING)
    inside = opened >= 0 and not any(c in before[opened + 1:] for c in CLOSING) and any(c in after for c in CLOSING)
    return inside or bool(REPORTING.search(before))


def hit_features(automaton: Automaton, texts: list[str]) -> np.ndarray:
    """Exact and misspelled hits of each text, weighted by their context, as logarithms and flags."""
    out = np.zeros((len(texts), 2))
    texts = [t.lower() for t in texts]
    for part in slices(texts):
        own = texts[part]
        cp, starts, ends, first = words_of(own)
        found = matches(automaton, cp, starts, ends)
        begins = np.cumsum([0, *map(len, own)])
        for i in np.flatnonzero(found):
            k = np.searchsorted(first, i, "right") - 1
            quoted = is_quoted(own[k], starts[i] - begins[k], ends[i] - begins[k])
            out[part.start + k, 2 - found[i]] += QUOTED_WEIGHT if quoted else 1.0
    return np.hstack([np.log1p(out), np.minimum(out, 1)])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression, the intercept last, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def train(docs: DataFrame, labels: DataFrame) -> tuple[Automaton, np.ndarray]:
    """The automaton and the weights, learned from at most ``MAX_TRAINING_ROWS`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``.  The rows are chosen by a hash of
    their id, so their ids are few enough to broadcast.
    """
    chosen = (labels.where("toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS))
    sample = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
                    .select(F.monotonically_increasing_id().alias("row"), "text", F.col("toxic").cast("int").alias("toxic")), "toxicity-sample")
    terms = learn_terms(sample)
    automaton = build_automaton(terms)
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = hit_features(shared.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*map(pa.array, x.T.copy()), batch.column("toxic")], [*"abcd", "toxic"])

    table = sample.mapInArrow(features, "a double, b double, c double, d double, toxic int").toPandas()
    if table.empty:
        # Nothing is known to be toxic, so nothing is called so.
        return automaton, np.array([0.0, 0, 0, 0, -30])
    return automaton, fit_logistic(table[[*"abcd"]].to_numpy(float), table["toxic"].to_numpy(float))


def score(docs: DataFrame, automaton: Automaton, weights: np.ndarray) -> DataFrame:
    """``docs`` with the probability of toxicity as ``toxicity`` and ``is_toxic``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            x = hit_features(shared.value, [t or "" for t in batch.column("text").to_pylist()])
            p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), pa.array(p >= THRESHOLD)], [*batch.schema.names, "toxicity", "is_toxic"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(apply, f"{fields}, toxicity double, is_toxic boolean")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic, told as in :func:`score_documents`, without moving any text."""
    return score(docs, *train(docs, labels.where(id_remainder(4) != 2))).where("not is_toxic").drop("toxicity", "is_toxic")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every row of ``docs``, learned from the rows of ``labels`` outside the held-out fold.

    Documents whose id falls in fold 2 of 4 are never learned from and carry ``held_out``.
    """
    scored = score(docs.select("doc_id", "text"), *train(docs, labels.where(id_remainder(4) != 2)))
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(False))
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         F.col("is_toxic").cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document in the ``documents`` table."""
    return score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
