"""The text operators on small rows, with nulls, empty and long texts, repeated rows and clashing columns.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import re
import time
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import (
    byte_bpe, cross_entropy, language_id, licenses, mixing, near_duplicates, quality, signatures, text_arrays, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, shingle string"
ENGLISH = "the old house of the north is near and that was in the river town where people walk to the market"
GERMAN = "das alte haus und der fluss ist nicht weit von den bergen die menschen gehen auf den markt und reden"
ODD = ["", None, "   \n", "word", "x" * 50_000, "é 漢字 👍 \x00 <|endoftext|>", ENGLISH, ENGLISH]


def documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i],
             len(t or ""), None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_language_is_learned_and_odd_texts_get_a_defined_result(spark):
    langs, log_prob = language_id.train(documents(spark, [ENGLISH, GERMAN, None, ENGLISH], lang=["en", "de", "en", None]))
    texts = ["the market of the town", "der markt und das haus", None, "123 !?", ""]
    got = {r.doc_id: r for r in language_id.predict(documents(spark, texts), langs, log_prob).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_language_of_an_empty_training_table_is_unknown(spark):
    langs, log_prob = language_id.train(documents(spark, []))
    assert [r.lang_pred for r in language_id.predict(documents(spark, [ENGLISH]), langs, log_prob).collect()] == ["und"]


def test_bpe_equals_the_tokenizers_library_and_round_trips(spark):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))
    texts = [*ODD, " a  b \n c ", "I'll say\t\tit's 12½ ", "tail ", "a\x1c b\x85c"]
    rows = byte_bpe.encode_documents(documents(spark, texts), byte_bpe.vocabulary(), with_ids=True).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = own.encode(text, add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()


def test_quality_separates_prose_from_noise_it_has_not_seen(spark):
    rng = np.random.default_rng(3)
    words = ENGLISH.split()
    good = [" ".join(rng.choice(words, 40)) for _ in range(120)]
    texts = [t if i % 2 else re.sub(" ", "*** ", t) for i, t in enumerate(good)] + ODD
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    rows = quality.score_documents(documents(spark, texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 120]
    assert held and all(r.predicted == r.doc_id % 2 for r in held)


def test_toxic_terms_are_found_when_misspelled_and_count_less_in_quotes():
    automaton = toxicity.build_automaton([toxicity.Term("blorgface"), toxicity.Term("zink", stem=True)])
    cp, starts, ends, _ = toxicity.words_of(["blorgface blorgfce blorgfacce blrogfaec zink zinkish zonk ordinary"])
    assert toxicity.matches(automaton, cp, starts, ends).tolist() == [2, 1, 1, 0, 2, 2, 0, 0]
    direct, quoted = toxicity.hit_features(automaton, ["you blorgface", 'they said "blorgface" is rude'])
    assert direct[0] > quoted[0] > 0


def test_toxicity_learns_its_terms_from_labels(spark):
    texts = [f"{ENGLISH} {w} {i}" for i, w in enumerate(["blorgface", "friend", "teacher"] * 30)] + ODD
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    rows = toxicity.score_documents(documents(spark, texts), labels).collect()
    assert len(rows) == len(texts)
    assert all(r.predicted == (r.doc_id % 3 == 0 and r.doc_id < 90) for r in rows)


@pytest.mark.parametrize("label", [None, 0])
def test_nothing_is_toxic_without_toxic_labels(spark, label):
    labels = spark.createDataFrame([(i, label) for i in range(5)], "doc_id long, toxic int")
    rows = toxicity.score_documents(documents(spark, ODD), labels).collect()
    assert len(rows) == len(ODD) and all(r.predicted == 0 and r.score < 0.2 for r in rows)


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = list(ODD)
    for _ in range(12):
        base = [f"w{n}" for n in rng.integers(0, 60, 60)]
        for edits in range(5):
            changed = list(base)
            for at in rng.integers(0, 60, edits):
                changed[at] = "edited"
            texts.append(" ".join(changed))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_one_row_of_each_near_duplicate_group_is_kept(spark):
    import corpus_pipeline
    other = " ".join(f"w{n}" for n in range(30))
    rows = [(1, ENGLISH), (1, ENGLISH), (2, ENGLISH), (3, other), (3, ENGLISH), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_first_of_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, ENGLISH), (3, other), (4, ""), (5, "")]


def test_copies_are_merged_before_sets_meet_at_a_shingle(spark, capsys):
    rows = spark.createDataFrame([(7, 1, 9, 1)] * 50 + [(7, 2, 9, 1), (8, 1, 9, 1)], "shingle long, set_key long, n long, step long")
    shared = near_duplicates.shared_prefixes(rows)
    assert sorted(map(tuple, shared.collect())) == [(7, 1, 9, 1), (7, 2, 9, 1)]
    shared.explain("simple")
    plan = capsys.readouterr().out
    assert 0 < plan.index("Window") < plan.index("HashAggregate")


def test_listed_prefixes_find_the_same_pairs_as_single_shingles(spark):
    rng = np.random.default_rng(2)
    rows = [(int(s), k, 40, 2, k % 5) for k in range(40) for s in rng.choice(30, 12, replace=False)]
    listed = near_duplicates.with_prefix_lists(spark.createDataFrame(rows, "shingle long, set_key long, n long, step long, grp long"))
    some = [listed.selectExpr("shingle", "set_key", "n", "step", "grp", "open", f"if({known}, own, null) own") for known in ("true", "false", "set_key % 3 > 0")]
    every, none, mixed = (sorted(map(tuple, near_duplicates.further_pairs(x).collect())) for x in some)
    assert every and every == none == mixed


def test_long_sets_do_not_meet_at_their_common_shingles(spark):
    rows = [(shingle, k, 1000, 1, k) for k in range(20) for shingle in (100 + k // 2, 7)]
    listed = near_duplicates.with_prefix_lists(spark.createDataFrame(rows, "shingle long, set_key long, n long, step long, grp long"))
    assert {(r.shingle == 7, r.open, r.own) for r in listed.collect()} == {(False, 2, None), (True, 1, None)}


def test_only_the_commonest_shingles_leave_the_executors(spark):
    rows = [(k, 1 + k % 3) for k in range(3000)] + [(5000, 1)] * 9
    shared = spark.createDataFrame(rows, "set_key long, weight long")
    value, weight = near_duplicates.commonest(shared, 1500)
    assert list(value) == sorted(value) and abs(len(value) - 1500) < 100
    known = dict(zip(value.tolist(), weight.tolist(), strict=True))
    assert known[5000] == 9 and all(known[k] == 3 for k in range(2, 3000, 3)) and 1 not in known.values()
    assert len(near_duplicates.commonest(shared, 5000)[0]) == 3001 and len(near_duplicates.commonest(shared.limit(0))[0]) == 0


def test_prefixes_of_long_sets_meet_their_pairs_as_one_row(spark, capsys):
    rows = [(shingle, k, 1000, 1, k) for k in range(20) for shingle in (100 + k // 2, 7)]
    listed = near_duplicates.with_prefix_lists(spark.createDataFrame(rows, "shingle long, set_key long, n long, step long, grp long"))
    near_duplicates.further_pairs(listed).explain("simple")
    assert "LeftSemi" not in capsys.readouterr().out


def test_few_texts_at_a_time_become_strings():
    batch = pa.RecordBatch.from_pydict({"text": [str(i) for i in range(1200)]})
    parts = list(text_arrays.in_pieces([batch, batch.slice(0, 0)]))
    assert [p.num_rows for p in parts] == [512, 512, 176]
    assert [t for p in parts for t in p.column("text").to_pylist()] == batch.column("text").to_pylist()


def test_fingerprints_compare_with_edited_and_next_text(spark):
    rows = {r.doc_id: r for r in signatures.compare_with_edits(documents(spark, ODD)).collect()}
    for i, text in enumerate(ODD):
        text, following = text or "", ODD[i - 1] or ""
        half = len(text) // 2
        assert rows[i].edited_sha256 == sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
    assert rows[6].fingerprint == rows[7].fingerprint and rows[7].near_next == 1


def test_long_runs_of_common_words_take_linear_time(spark):
    texts = ["river " + "the " * 100_000 + "market town", "river the market town", "the of and river a the market"]
    signed = signatures.with_signatures(documents(spark, texts), {"text": "own"})
    began = time.monotonic()
    sizes = {r.doc_id: r.n for r in signed.selectExpr("doc_id", "size(own) n").collect()}
    assert sizes == {0: 2, 1: 2, 2: 2} and time.monotonic() - began < 30


def test_similar_signature_sets_are_paired(spark):
    rows = [(1, list(range(20))), (2, list(range(1, 20))), (3, list(range(20))), (4, [90, 91])]
    pairs = signatures.similar_documents(spark.createDataFrame(rows, "doc_id long, signatures array<int>")).collect()
    assert {frozenset((p.doc_id, p.other_id)) for p in pairs} == {frozenset((1, 2)), frozenset((1, 3))}


def test_license_phrases_and_passages(spark):
    mit = next(t for t, label in licenses.PASSAGES.items() if label == "mit")
    texts = ["Released under the MIT License. under the mit license", "Apache License, Version 2.0; CC BY-NC", f"x {mit.replace('free of charge', 'free')}", *ODD]
    rows = {r.doc_id: r for r in licenses.label_documents(documents(spark, texts)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (2, 1, 5, "mit")
    assert rows[1].base_labels == "apache-2,cc-by-nc"
    assert (rows[2].n_base, rows[2].base_labels, rows[2].labels) == (0, "", "mit") and rows[2].first_word is None
    assert rows[4].n_words == 0 and rows[4].labels == ""


def test_creative_commons_licenses_are_told_apart(spark):
    notice = "See below. This work is licensed under a Creative Commons Attribution{} International License."
    kinds = {" 4.0": "cc-by", "-NonCommercial 4.0": "cc-by-nc", "-ShareAlike 4.0": "cc-by-sa", "-Non-Commercial 4.0": "cc-by-nc",
             "-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa", "-NoDerivatives 4.0": "cc-by-nd", "-Noncommercial-No Derivative Works 3.0": "cc-by-nc-nd"}
    texts = [notice.format(k) for k in kinds] + [notice.format(" 4.0") + " Pictures: " + notice.format("-ShareAlike 4.0")]
    rows = {r.doc_id: r.labels for r in licenses.label_documents(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == [*kinds.values(), "cc-by,cc-by-sa"]


def test_gnu_licenses_are_told_apart(spark):
    notice = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
              "the Free Software Foundation. You should have received a copy of the GNU {} License along with it.")
    kinds = {("program", "General Public"): "gpl", ("library", "Lesser General Public"): "lgpl", ("library", "Library General Public"): "lgpl",
             ("program", "Affero General Public"): "agpl"}
    rows = licenses.label_documents(documents(spark, [notice.format(what, name, name) for what, name in kinds])).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(kinds.values()))


def test_mix_meets_its_targets(spark):
    source = ["a", "b", None] * 100
    docs = mixing.sized(documents(spark, ["word " * (1 + i % 50) for i in range(299)] + [None], source=source))
    rows = mixing.mix(docs).collect()
    assert rows and sorted(rows) == sorted(mixing.mix(docs.repartition(3)).collect())
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert sum(r.taken for r in rows if r.target == target) == pytest.approx(target, abs=mixing.BLOCK_WORDS)


def test_seats_follow_the_highest_quotients():
    votes, won = np.array([53.0, 24.0, 23.0]), np.zeros(3, int)
    for _ in range(7):
        won[np.argmax(votes / (2 * won + 1))] += 1
    assert mixing.highest_quotients(votes, 7).tolist() == won.tolist()


def test_relevance_prefers_the_target_domain(spark):
    from pyspark.sql import functions as F
    texts = [ENGLISH, GERMAN] * 20 + ODD
    docs = documents(spark, texts)
    targets = docs.where((F.col("doc_id") < 30) & (F.col("doc_id") % 2 == 0))
    rows = {r.doc_id: r for r in cross_entropy.score_documents(docs, targets, cross_entropy.count_words(docs, targets)).collect()}
    assert rows[38].loss_difference < rows[39].loss_difference
    assert rows[41].n_words == 0 and rows[41].loss_difference is None


def test_relevance_counts_every_word_and_pair_exactly(spark, monkeypatch):
    from collections import Counter
    from math import log
    monkeypatch.setattr(cross_entropy, "BLOCK_CHARS", 1 << 9)
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 60) % 10**6) for _ in range(40)] + ["", None]
    docs, targets = documents(spark, texts), spark.range(0, 42, 3).toDF("doc_id")
    rows = {r.doc_id: r for r in cross_entropy.score_documents(docs, targets, cross_entropy.count_words(docs, targets)).collect()}

    def counts(text):
        w = (text or "").split()
        before = ["", *w[:-1]] if w else []
        return Counter([*w, *((b, None) for b in before), *zip(before, w, strict=True)])

    total = [sum((counts(t) for i, t in enumerate(texts) if (i % 3 == 0) == side), Counter()) for side in (False, True)]
    mass = [sum(n for key, n in c.items() if isinstance(key, str)) for c in total]
    vocabulary = len({key for c in total for key in c if isinstance(key, str)})
    for i, text in enumerate(texts[:40]):
        for side, got in enumerate((rows[i].background_loss, rows[i].target_loss)):
            c, scale, loss = total[side] - counts(text) if (i % 3 == 0) == side else total[side], min(mass) / mass[side], 0
            w = text.split()
            for before, word in zip(["", *w[:-1]], w, strict=True):
                left = c[before, None] * scale
                seen = c[before, word] * scale / left if left else 0
                loss -= log((20 * (c[word] * scale + 0.5) / (min(mass) + 0.5 * vocabulary) + left * seen) / (left + 20))
            assert got == pytest.approx(loss / len(w))
    assert len(rows) == 42 and rows[41].n_words == 0


@pytest.mark.parametrize("keys", [[5], [0, 2 ** 64 - 1], [3, 4, 300, 2 ** 40], list(range(7, 5000, 3))])
def test_packed_keys_round_trip(keys):
    assert cross_entropy.unpacked_keys(cross_entropy.packed_keys(np.array(keys, np.uint64))).tolist() == keys


def test_word_hashes_depend_on_the_word_alone():
    cp, offsets = text_arrays.code_points(["ab cd ab", "cd"])
    starts, ends, first = text_arrays.spans(cp != 32, offsets)
    h = text_arrays.hash_spans(cp, starts, ends)
    assert first.tolist() == [0, 3, 4] and h[0] == h[2] != h[1] == h[3]


@pytest.mark.parametrize("job", [byte_bpe.encode_documents, near_duplicates.near_duplicate_groups, signatures.compare_with_edits, licenses.label_documents])
def test_tables_without_rows(spark, job):
    arguments = (byte_bpe.vocabulary(),) if job is byte_bpe.encode_documents else ()
    assert job(documents(spark, []), *arguments).collect() == []
