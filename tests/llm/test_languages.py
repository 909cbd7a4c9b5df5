"""Held-out accuracy of language identification, and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quayside.llm.languages import identified


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    got = identified(docs, ~held_out).join(docs.select("doc_id", "lang", held_out.alias("held_out")), "doc_id")
    rows = [r for r in got.collect() if r.held_out]
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    """Made-up words of two languages; some rows lack a text, letters, a language or an id."""
    rnd = random.Random(1)
    words = {"aa": ["the", "thing", "with", "other"], "bb": ["über", "straße", "nicht", "öl"]}
    rows = [(i, " ".join(rnd.choices(words[k], k=12)), k, 1.0) for i in range(200) for k in [rnd.choice(["aa", "bb"])]]
    odd = [(900, None, "aa", 1.0), (901, "12 $$ \n", "bb", 1.0), (902, "", None, 1.0), (903, "straße über öl nicht", None, 1.0),
           (None, "the other thing with", None, 1.0), (904, "the thing with " * 60_000, None, 1.0), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in identified(docs, F.lit(True)).collect()}
    assert [got[i].lang_pred for i in (900, 901, 902, 903, None, 904)] == ["und", "und", "und", "bb", "aa", "aa"]
    assert got[900].score == 0 and got[903].score > 0.8
    assert {r.lang_pred for r in identified(docs, F.lit(False)).collect()} == {"und"}
    assert identified(docs.limit(0), F.lit(True)).collect() == []
