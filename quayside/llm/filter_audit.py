"""How quality filters overlap: what each removes, in whatever order they are applied.

A document's failed filters are a row of a mask matrix.  Combined with the filters' places in every
order by minimum, it gives the step at which each order removes the document.  Documents of one part
that fail the same filters are counted in Spark first, so a part has at most ``2 ** filters`` masks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import byte_texts, flat_bytes, portions, record_batch
from quayside.workspace import cut_lineage

FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 2
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
CAPITALS = np.isin(np.arange(256), range(65, 91))
#: The first byte of every character in UTF-8.
BEGINNINGS = np.arange(256) & 0xC0 != 0x80
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def text_failures(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask, text_key)``: which of the filters on a text alone it fails, one bit each
    (few words, few distinct words, many capitals, symbols), and a 128-bit key of the text."""
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            data, offsets = flat_bytes(batch.column("text"))
            texts = byte_texts(batch.column("text")).to_pylist()
            words = [text.split() for text in texts]
            n_words = np.fromiter(map(len, words), np.int64, len(texts))
            distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(texts))
            capitals, length = _per_text(CAPITALS[data], offsets), _per_text(BEGINNINGS[data], offsets)
            fails = (n_words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * n_words,
                     100 * capitals > MAX_CAPITALS_PERCENT * length, _per_text(SYMBOLS[data], offsets) > 0)
            yield record_batch(doc_id=batch.column("doc_id"), part=batch.column("part"),
                               mask=sum(f.astype(np.int64) << k for k, f in enumerate(fails)),
                               text_key=pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary()))

    return docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part")).mapInArrow(
        judged, "doc_id long, part string, mask long, text_key binary")


def failures(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask)`` with the last bit for texts that a document with a smaller id has too.

    The first document of each text is joined by its id, so no group of copies meets in one task.
    """
    found = cut_lineage(text_failures(docs))
    first = found.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    is_copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return found.join(first, ["doc_id", "text_key"], "left").select(
        "doc_id", "part", F.col("mask").bitwiseOR(F.when(is_copy, 16).otherwise(0)).alias("mask"))


def removal_steps(n_filters: int, orders: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each order removes documents of each mask; ``n_filters`` if never.

    ``orders`` holds a filter per step; its inverse permutation is the filters' positions.
    """
    positions = np.argsort(orders, axis=1)
    failed = (np.arange(1 << n_filters)[:, None] >> np.arange(n_filters)) & 1 == 1
    return np.where(failed[:, None, :], positions[None], n_filters).min(axis=2)


def order_counts(weights: np.ndarray, orders: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per order and step from ``weights``: documents, good and toxic ones of each mask."""
    n_orders, n = orders.shape
    steps = removal_steps(n, orders)
    lost = np.zeros((3, n_orders, n + 1), np.int64)
    for own, weight in zip(lost, weights):
        np.add.at(own, (np.arange(n_orders)[None], steps), weight[:, None])
    removed, good, toxic = lost[:, :, :n]
    masks = np.arange(1 << n)
    fails = np.array([weights[0][masks >> f & 1 == 1].sum() for f in range(n)])
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, orders, removed)
    return {"kept": weights[0].sum() - np.cumsum(removed, axis=1), "removed": removed,
            "redundant": fails[orders] - removed, "unique_fails": weights[0][1 << orders],
            "good_lost": good, "toxic_lost": toxic, "shapley": shapley[orders]}


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each part (``source``) of ``docs`` in all 120 orders.

    One row per part, order and step: documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here and so labelled), and ``shapley`` (removed by its filter over all orders).

    A null text is empty and a null source an empty string.  Rows with the same id and text are no
    copies of each other; rows without an id count, but are copies of nothing.  Of repeated labels
    any positive one counts.  Other columns are ignored; an empty table gives no rows.
    """
    flag = lambda c: F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c)
    marks = labels.groupBy("doc_id").agg(flag("quality"), flag("toxic"))
    counts = (failures(docs).join(marks, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    per_part = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    names = ["".join(p) for p in permutations(FILTERS)]
    orders = np.array([[FILTERS.index(f) for f in name] for name in names])

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, masks in zip(batch.column("part").to_pylist(), batch.column("masks").to_pylist()):
                weights = np.zeros((3, 1 << len(FILTERS)), np.int64)
                for m in masks:
                    weights[:, m["mask"]] = m["n"], m["good"], m["toxic"]
                yield record_batch(part=[part] * orders.size, filter_order=np.repeat(names, len(FILTERS)).tolist(),
                                   step=np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(names)),
                                   **{name: c.ravel() for name, c in order_counts(weights, orders).items()})

    return per_part.mapInArrow(combined, "part string, filter_order string, step int, "
                               + ", ".join(f"{c} long" for c in COUNTS))
