"""Removing byte strings that an earlier document holds too.

Equal windows meet in the bucket of their minimiser (see ``repeats``).  There a bounded suffix
order and its Burrows-Wheeler transform are built, and common prefixes are derived in order of
their length: the boundaries between suffixes that differ after n bytes, carried back over the
byte before each suffix, are the boundaries of those that differ after n + 1.  The expansion
stops at the window's length, so longer repeats cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.batches import byte_texts, flat_bytes, portions, record_batch
from quayside.llm.repeats import covered, repeated_spans

#: A random value for each byte.
BYTE_VALUES = np.random.default_rng(2025).integers(0, 2**64, 256, np.uint64)
#: Bytes that a minimiser spans.
GROUP = 16


def _read(batch: pa.RecordBatch):
    data, offsets = flat_bytes(batch.column("text"))
    view = memoryview(np.ascontiguousarray(data))
    return BYTE_VALUES[data], offsets, lambda a, b: bytes(view[a:b])


def prefix_groups(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and where a new prefix of ``depth`` symbols begins.

    ``symbols`` are below 512; 0 separates strings.
    """
    n = len(symbols)
    padded = np.concatenate([symbols, np.zeros(7, symbols.dtype)]).astype(np.uint64)
    key = padded[:n]
    for k in range(1, 7):
        key = key << np.uint64(9) | padded[k:n + k]
    order = np.argsort(key)
    ranked = key[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    rank = np.zeros(n + 2 * depth, np.uint64)
    rank[order] = 1 + np.maximum.accumulate(np.where(new, np.arange(n), 0))
    have = 7
    while have < depth:
        # Only suffixes that are still tied are told apart by what follows their known prefix.
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        rows = order[tied]
        key = rank[rows] << np.uint64(32) | rank[rows + have]
        sub = np.argsort(key)
        ranked = key[sub]
        order[tied] = rows = rows[sub]
        new[tied] = again = np.append(True, ranked[1:] != ranked[:-1])
        rank[rows] = 1 + np.maximum.accumulate(np.where(again, tied, 0))
        have *= 2
    # ``before`` is the transform; its stable order maps each row to the row of the suffix that
    # is one symbol longer.
    before = symbols[order - 1]
    back = np.argsort(before, kind="stable")
    first = symbols[order]
    begins = np.append(True, first[1:] != first[:-1])
    open_rows = np.flatnonzero(~begins)
    upper, lower = back[open_rows - 1], back[open_rows]
    for _ in range(depth - 1):
        interval = np.cumsum(begins, dtype=np.int32)
        differs = interval[upper] != interval[lower]
        if not differs.any():
            break
        begins[open_rows[differs]] = True
        same = ~differs
        open_rows, upper, lower = open_rows[same], upper[same], lower[same]
    return order, begins


def interval_owners(strings: list[bytes], least: np.ndarray, window: int) -> np.ndarray:
    """For the windows of each string in turn, the least document whose string holds them."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint16) + 1
    ends = np.cumsum(sizes + 1) - 1
    symbols[ends] = 0
    order, begins = prefix_groups(symbols, window)
    ids = np.repeat(least, sizes + 1)
    at = np.flatnonzero(begins)
    owner = np.empty(len(symbols), np.int64)
    owner[order] = np.repeat(np.minimum.reduceat(ids[order], at), np.diff(at, append=len(order)))
    whole = np.arange(len(symbols)) + window <= np.repeat(ends, sizes + 1)
    return owner[whole]


def without_repeated_bytes(docs: DataFrame, window: int = 50, whole_characters: bool = False) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)`` for every row of ``docs``.

    A byte goes if a string of ``window`` bytes covers it that also starts in a document with a
    smaller ``doc_id``, judged on the texts as given.  ``kept`` holds the remaining bytes; a cut
    may part a character of several bytes, unless ``whole_characters`` has all of its bytes go.
    ``n_spans`` counts the maximal removed runs.

    A null text is empty, texts shorter than the window stay whole, rows without an id stay as
    they are, and a repeated row gives its result again (its own id is not smaller).  Other
    columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs, _read, interval_owners, window, GROUP, unit_bytes=1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            kept, counts = [], []
            for text, found in zip(byte_texts(batch.column("text")).to_pylist(), batch.column("spans").to_pylist()):
                if not found:
                    kept.append(text)
                    counts.append((len(text), 0, 0))
                    continue
                data, gone = np.frombuffer(text, np.uint8), covered(found, len(text))
                if whole_characters:
                    character = np.cumsum((data & 0xC0) != 0x80)
                    gone = (np.bincount(character, gone) > 0)[character]
                kept.append(data[~gone].tobytes())
                counts.append((len(text), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
            n = np.array(counts, np.int64).reshape(-1, 3)
            yield record_batch(doc_id=batch.column("doc_id"), kept=pa.array(kept, pa.binary()),
                               n_bytes=n[:, 0], n_removed=n[:, 1], n_spans=n[:, 2])

    return docs.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
