"""Every stage of the corpus pipeline on rows with null, empty and repeated texts, all made up for the tests."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "the old house of the north is near the river town where people walk to the market {}"
ROWS = [(i, PROSE.format(i), None, "s", 80) for i in range(40)] + [(90, None, None, None, None), (91, "", "", "", 0), (92, "  ", None, "s", 2), (3, PROSE.format(3), None, "s", 80)]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture()
def folder(spark, scratch):
    """A folder whose labels know good and bad texts, but none that is toxic."""
    spark.createDataFrame([(i, i % 2, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_an_unlabelled_corpus_survives_the_toxicity_stage(spark, docs, folder):
    assert sorted(map(str, corpus_pipeline.drop_toxic(spark, docs, folder).collect())) == sorted(map(str, docs.collect()))


def test_the_quality_stage_keeps_whole_rows(spark, docs, folder):
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns and set(map(tuple, kept.collect())) <= set(ROWS)


def test_the_mix_leaves_out_texts_without_words(spark, docs, folder):
    mixed = [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, folder).collect()]
    assert set(mixed) == set(range(40)) and all(mixed.count(i) <= 6 for i in range(40))
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), folder).collect() == []


def test_the_mix_moves_no_text_of_a_small_corpus(spark, docs, folder, capsys, monkeypatch):
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    mixed.explain("simple")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    monkeypatch.setattr(corpus_pipeline, "BROADCAST_ROWS", 0)
    assert sorted(map(str, corpus_pipeline.mix_sources(spark, docs, folder).collect())) == sorted(map(str, mixed.collect()))


def test_every_row_is_tokenized(spark, docs, folder):
    rows = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r[0] for r in ROWS)
    assert {r.n_tokens for r in rows if r.doc_id in (90, 91)} == {0}
