"""Raked weights meet their targets, and draws follow the probabilities."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from quayside.llm.mixing import mixed


def test_targets(spark):
    rnd = random.Random(9)
    rows = [(i, "w " * rnd.randint(1, 20), rnd.choices(["a", "b", None], [8, 1, 1])[0], rnd.choice(["en", "de"]), 1, rnd.choice("xy"))
            for i in range(6000)] + [(9000, None, None, None, 1, "x"), (9001, "", "a", "en", 1, "y"), (1, None, "a", "en", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, probability int, kind string")
    table = lambda **shares: spark.createDataFrame(list(shares.items()), "value string, target double")
    targets = {"source": table(a=0.4, b=0.4, unknown=0.2), "lang": table(en=0.7, de=0.3, unknown=0.0), "topic": table(x=0.5, y=0.5)}
    got = mixed(docs, targets, topic=docs["kind"], keep=0.2).collect()
    assert len(got) == len(rows)
    expected, drawn = defaultdict(float), defaultdict(float)
    for r in got:
        for m in ("source", "lang", "topic"):
            expected[m, r[m]] += r.tokens * r.probability
            drawn[m, r[m]] += r.tokens * r.chosen
    for m, table_ in targets.items():
        total = sum(v for (k, _), v in expected.items() if k == m)
        for value, share in table_.collect():
            assert expected[m, value] / total == pytest.approx(share, abs=0.01)
            assert drawn[m, value] / total == pytest.approx(share, abs=0.05)
    tokens = sum(r.tokens for r in got)
    assert sum(r.tokens * r.probability for r in got) == pytest.approx(0.2 * tokens, rel=0.01)
    everything = mixed(docs, targets, topic=docs["kind"], keep=1.0).where("source = 'b'").collect()
    assert {r.probability for r in everything} == {1.0} and all(r.chosen for r in everything)


def test_defaults(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", None)], "doc_id long, text string, source string, lang string")
    row, = mixed(docs).collect()
    assert (row.tokens, row.lang, row.topic, row.probability) == (3, "unknown", "notes", pytest.approx(0.8))
    assert mixed(docs.limit(0)).collect() == []
