"""Repeated bytes and words against a direct search over all windows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from quayside.llm.batches import PORTION, portions
from quayside.llm.byte_repeats import without_repeated_bytes
from quayside.llm.word_repeats import without_repeated_words

SCHEMA = "doc_id long, text string, kept string, spans int"


def brute_force(docs: list[tuple[int | None, list]], window: int) -> dict[int | None, list[bool]]:
    """For each document, which units a window covers that a smaller document holds."""
    first: dict[tuple, int] = {}
    for i, units in docs:
        for k in range(len(units) - window + 1 if i is not None else 0):
            key = tuple(units[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, units in docs:
        gone = [False] * len(units)
        for k in range(len(units) - window + 1 if i is not None else 0):
            if first[tuple(units[k:k + window])] < i:
                gone[k:k + window] = [True] * window
        out[i] = gone
    return out


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, edited copies, shared passages, periodic and odd texts."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rnd.choices(words, k=n))
    passage, base = prose(70), prose(400).split(" ")
    out = [(i, prose(rnd.randint(1, 300))) for i in range(10, 40)]
    out += [(i, f"{prose(20)}\n{passage}\t {prose(30)}") for i in range(40, 60)]
    for i in range(60, 80):
        edited = list(base)
        for _ in range(4):
            edited[rnd.randrange(400)] = "edit"
        out.append((i, " ".join(edited)))
    out += [(5, passage), (3, "a" * 300), (81, "a" * 170), (82, "ab " * 90), (83, "b a" * 80), (84, None), (85, ""),
            (86, " \n"), (87, prose(3)), (88, out[0][1]), (88, out[0][1]), (None, passage), (-4, out[3][1]),
            (2**40, prose(9000) + " " + passage)]
    rnd.shuffle(out)
    return out


@pytest.mark.parametrize("per_batch", [7, 10_000])
def test_bytes(spark, texts, per_batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", per_batch)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)
    got = without_repeated_bytes(docs).collect()
    expected = brute_force([(i, list((t or "").encode())) for i, t in texts], 50)
    assert len(got) == len(texts)
    whole = {i: (t or "").encode() for i, t in texts}
    for row in got:
        gone = expected[row.doc_id]
        assert row.kept == bytes(b for b, g in zip(whole[row.doc_id], gone) if not g)
        assert (row.n_bytes, row.n_removed) == (len(gone), sum(gone))
        assert row.n_spans == sum(g and not p for g, p in zip(gone, [False, *gone]))
    assert sum(r.n_removed for r in got) > 10_000


@pytest.mark.parametrize("per_batch", [7, 10_000])
def test_words(spark, texts, per_batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", per_batch)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)
    got = without_repeated_words(docs).collect()
    words = {i: (t or "").split() for i, t in texts}
    expected = brute_force([(i, (t or "").split()) for i, t in texts], 50)
    assert len(got) == len(texts)
    for row in got:
        gone = expected[row.doc_id]
        assert row.kept == " ".join(w for w, g in zip(words[row.doc_id], gone) if not g)
        assert (row.n_words, row.n_removed) == (len(gone), sum(gone))
    assert sum(r.n_removed for r in got) > 2_000


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert without_repeated_bytes(docs).collect() == []
    assert without_repeated_words(docs).collect() == []


def test_portions_keep_every_row():
    """Made-up lengths: empty, null and over a whole portion."""
    texts = ["a" * (PORTION // 3)] * 7 + [None, "", "b" * (2 * PORTION), "c"]
    batch = pa.RecordBatch.from_pydict({"text": texts, "doc_id": range(len(texts))})
    parts = list(portions([batch.slice(0, 0), batch]))
    assert [i for p in parts for i in p["doc_id"].to_pylist()] == list(range(len(texts)))
    assert all(len(p) < 2 or sum(len(t or "") for t in p["text"].to_pylist()[1:]) <= PORTION for p in parts)
