"""Removing word sequences that an earlier document holds too.

Consecutive windows of words that share a minimiser travel as one packed string to the bucket of
that minimiser (see ``repeats``), where sorting brings equal windows together and tells exactly
which documents hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from quayside.llm.batches import byte_texts, portions, record_batch
from quayside.llm.repeats import covered, repeated_spans

#: Words that a minimiser spans.
GROUP = 8
#: Word hashes a worker keeps before it starts anew.
KEPT_WORDS = 250_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def _read(batch: pa.RecordBatch):
    texts = [text.split() for text in byte_texts(batch.column("text")).to_pylist()]
    words = [word for text in texts for word in text]
    if len(_hashes) > KEPT_WORDS:
        _hashes.clear()
    units = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    offsets = np.cumsum([0, *map(len, texts)])
    return units, offsets, lambda a, b: b" ".join(words[a:b])


def window_owners(strings: list[bytes], least: np.ndarray, window: int) -> np.ndarray:
    """For the windows of each string in turn, the least document whose string holds them."""
    numbers: dict[bytes, int] = {}
    texts = [s.split(b" ") for s in strings]
    rank = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], np.uint64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.repeat(np.cumsum(sizes), sizes)
    ids = np.repeat(least, sizes)

    have = 1
    while have < window:
        # Ranks of ``have`` words each, joined in pairs, are ranks of up to twice as many words.
        step = min(have, window - have)
        key = rank[:-step] << np.uint64(32) | rank[step:]
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(len(key), np.uint64)
        rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1])).astype(np.uint64)
        have += step
    whole = np.flatnonzero(np.arange(len(rank)) + window <= ends[:len(rank)])
    rank = rank[whole].astype(np.int64)
    owner = np.full(int(rank.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(owner, rank, ids[whole])
    return owner[rank]


def without_repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, kept, n_words, n_removed)`` for every row of ``docs``.

    Words are runs of characters other than space and the controls 9 to 13.  A word goes if a
    window of ``window`` words covers it that also starts in a document with a smaller
    ``doc_id``, judged on the texts as given.  ``kept`` has the remaining words, joined by a space.

    A null text has no words, texts shorter than the window keep all theirs, rows without an id
    stay as they are, and a repeated row gives its result again (its own id is not smaller).
    Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs, _read, window_owners, window, GROUP, unit_bytes=6)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            kept, n_words, n_removed = [], [], []
            for text, found in zip(byte_texts(batch.column("text")).to_pylist(), batch.column("spans").to_pylist()):
                words = text.split()
                n_words.append(len(words))
                if found:
                    gone = covered(found, len(words)).tolist()
                    words = [w for w, g in zip(words, gone) if not g]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield record_batch(doc_id=batch.column("doc_id"), kept=pa.array(kept, pa.string()),
                               n_words=pa.array(n_words, pa.int64()), n_removed=pa.array(n_removed, pa.int64()))

    return docs.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, kept string, n_words long, n_removed long")
