"""Each stage of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "ru", None, None, "x") for i, t in texts], SCHEMA)


def test_cut_texts_stay_whole_characters(spark):
    """A passage ends between two letters that share their first byte, so a cut parts the second."""
    rnd = random.Random(5)
    words = lambda n: " ".join("".join(rnd.choices("абвгдежзик", k=6)) for _ in range(n))
    passage = words(20)
    texts = {1: f"{words(30)} {passage}а {words(9)}", 2: f"{words(30)} {passage}б {words(9)}", 3: words(40)}
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, _documents(spark, texts.items()), "").collect()}
    before, after = texts[2].split(passage)
    assert got[1].text == texts[1] and got[3].text == texts[3]
    assert got[2].text == before[:-1] + after[1:]
    assert got[2].n_chars == len(got[2].text)
    assert got[2].asDict().keys() == {"doc_id", "text", "lang", "source", "n_chars"}


def test_stages_take_odd_rows(spark):
    """Nulls, repeated rows, an empty table and an extra column named like one of the results."""
    rnd = random.Random(6)
    text = lambda: " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(60))
    docs = _documents(spark, [(1, text()), (1, text()), (2, text()), (3, None), (None, text()), (4, "")])
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, rows, "")
            assert out.columns == corpus_pipeline.COLUMNS
            assert {r.doc_id for r in out.collect()} <= {r.doc_id for r in rows.collect()}
    kept = {r.doc_id for r in corpus_pipeline.drop_poor_texts(spark, docs, "").collect()}
    assert kept == {1, 2}
