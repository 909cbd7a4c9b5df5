"""Arrow batches as numpy arrays and Python byte strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that a worker takes apart at a time, unless one text has more.
PORTION = 4 << 20


def portions(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``PORTION`` bytes at most.

    A text taken apart into words or hashes needs many times its own memory.
    """
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False),
                         dtype=np.int64) // PORTION
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def byte_texts(column: pa.Array) -> pa.LargeBinaryArray:
    """A text column as UTF-8 byte strings; null becomes empty."""
    return column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins and the last ends."""
    texts = byte_texts(column)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if len(texts) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def longs(column: pa.Array) -> np.ndarray:
    """An integer column without nulls as int64."""
    return column.cast(pa.int64()).to_numpy(zero_copy_only=False)


def record_batch(**columns: list | np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)
