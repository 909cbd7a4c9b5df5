"""Finding every window of a text that also occurs in an earlier document.

A text is a sequence of units (bytes or words) and a window is a fixed number of consecutive
units.  Each window is represented by its minimiser, the least hash among its short unit groups,
so equal windows have equal minimisers wherever they stand.  Consecutive windows with the same
minimiser form a run.

1. Hashes of long minimisers (twice as many units), packed and once per Arrow batch, meet by hash
   range.  Those seen in two documents set a bit of a filter whose size is bounded; when it fills
   up, more windows travel, and none is missed.
2. Runs of windows that pass the filter travel to the bucket of their minimiser as one packed string each.
   A string that a task has met in an earlier document is known to repeat it and stays.  So a
   passage shared by a third of all documents reaches its bucket a few times per task, not once
   per document.
3. Each bucket finds, for every window, the least document that holds it.  Windows of later
   documents become spans of repeated units.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import longs, portions, record_batch

#: Bytes of strings that a task remembers before it starts anew.
REMEMBERED = 16 << 20
#: Window starts that are hashed at a time, so that the arrays stay in the processor's cache.
SLICE = 1 << 18
#: The filter takes 2**30 bits (128 MB) at most.
LARGEST_FILTER = 30
#: Text bytes for each bucket partition.
BUCKET_BYTES = 8 << 20
#: Windows that a bucket partition compares at a time, besides those with the same minimiser.
COMPARED = 1 << 15

#: What travels with each string: its document, place, windows, minimiser and size, packed as numbers.
PACKED = {"doc_id": np.int64, "start": np.int32, "windows": np.int32, "bucket": np.uint32, "size": np.int32}

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return (h ^ (h >> np.uint64(27))) * _ODD


def _grown(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """``join`` over every ``size`` consecutive values, by doubling."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = join(values[:-step], values[step:])
        have += step
    return values


def runs(units: np.ndarray, offsets: np.ndarray, window: int, group: int,
         wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: document index, first unit, windows, hash.

    ``units`` holds a random 64-bit value per unit, ``offsets`` where each document begins.
    With ``wanted``, a truth value per unit, only the windows that start there are in runs.
    """
    found = []
    last = len(units) - window + 1
    for a in range(0, last, SLICE):
        b = min(a + SLICE, last)
        hashes = _grown(units[a:b + window - 1], group, lambda x, y: x * _ODD + (y ^ (y >> np.uint64(29))))
        least = _grown(hashes ^ (hashes >> np.uint64(32)), window - group + 1, np.minimum)
        begins = np.empty(b - a, bool)
        begins[0] = True
        np.not_equal(least[1:], least[:-1], out=begins[1:])
        for edge in (offsets[:-1], np.maximum(offsets[1:] - window + 1, offsets[:-1])):
            begins[edge[(edge >= a) & (edge < b)] - a] = True
        if wanted is not None:
            begins[1:] |= wanted[a + 1:b] != wanted[a:b - 1]
        at = np.flatnonzero(begins)
        doc = np.searchsorted(offsets, at + a, "right") - 1
        n = np.diff(at, append=b - a)
        whole = at + a + window <= offsets[np.minimum(doc + 1, len(offsets) - 1)]
        if wanted is not None:
            whole &= wanted[at + a]
        found.append((doc[whole], at[whole] + a, n[whole], mixed(least[at[whole]])))
    if not found:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    return tuple(np.concatenate(x) for x in zip(*found))


def _inside(starts: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in the given stretches, none of which overlap."""
    change = np.zeros(size + 1, np.int8)
    change[starts] += 1
    change[starts + n] -= 1
    return np.cumsum(change[:-1], dtype=np.int8).view(bool)


def _filter_bits(docs: DataFrame, read: Callable, unit_bytes: int, window: int, group: int,
                 n_bytes: int) -> tuple[int, np.ndarray]:
    """A bit per range of hashes: set if some minimiser there stands in two documents."""
    size = min(LARGEST_FILTER, max(16, math.ceil(math.log2(1 + 4 * n_bytes / unit_bytes / (window - group)))))
    parts = max(4, size - 21)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            units, offsets, _ = read(batch)
            doc, _, _, h = runs(units, offsets, window, group)
            if not len(h):
                continue
            order = np.argsort(h)
            h, ids = h[order], longs(batch.column("doc_id"))[doc[order]]
            first = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
            twice = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
            h = h[first]
            low = (h >> np.uint64(32 - parts)).astype(np.uint32)
            cuts = np.searchsorted(h, np.arange(1, 1 << parts, dtype=np.uint64) << np.uint64(64 - parts))
            rows = [(k, x[~t].tobytes(), x[t].tobytes())
                    for k, (x, t) in enumerate(zip(np.split(low, cuts), np.split(twice, cuts))) if len(x)]
            k, once, often = zip(*rows)
            yield record_batch(part=pa.array(k, pa.int32()), once=pa.array(once, pa.binary()),
                               often=pa.array(often, pa.binary()))

    def bits(table: pa.Table) -> pa.Table:
        once = np.sort(np.frombuffer(b"".join(table["once"].to_pylist()), np.uint32))
        often = np.frombuffer(b"".join(table["often"].to_pylist()), np.uint32)
        repeated = np.concatenate([often, once[1:][once[1:] == once[:-1]]])
        marks = np.zeros(1 << (size - parts), bool)
        marks[repeated >> np.uint32(32 - size + parts)] = True
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(marks).tobytes()])})

    packed = docs.mapInArrow(hashes, "part int, once binary, often binary")
    found = packed.groupBy("part").applyInArrow(bits, "part int, bits binary").collect()
    out = np.zeros((1 << parts, 1 << (size - parts - 3)), np.uint8)
    for part, row in found:
        out[part] = np.frombuffer(row, np.uint8)
    return size, out.ravel()


def _spans(ids: np.ndarray, starts: np.ndarray, n: np.ndarray, window: int, mask: np.ndarray | None,
           ) -> pa.RecordBatch:
    """Spans of repeated units, packed as (first, end) pairs, one row for each document.

    ``mask`` tells for the windows of each row in turn whether they repeat; None: they all do.
    """
    if mask is not None:
        edge = np.cumsum(n)
        begins = mask.copy()
        begins[1:] &= ~mask[:-1]
        first_of_row = (edge - n)[n > 0]
        begins[first_of_row] = mask[first_of_row]
        ends = mask.copy()
        ends[:-1] &= ~mask[1:]
        ends[edge[n > 0] - 1] = mask[edge[n > 0] - 1]
        at, to = np.flatnonzero(begins), np.flatnonzero(ends)
        row = np.searchsorted(edge, at, "right")
        shift = starts[row] - (edge - n)[row]
        ids, starts, n = ids[row], at + shift, to - at + 1
    order = np.lexsort((starts, ids))
    ids = ids[order]
    pairs = np.stack([starts, starts + n + window - 1], 1)[order].astype(np.int64)
    cuts = np.flatnonzero(ids[1:] != ids[:-1]) + 1
    return record_batch(doc_id=pa.array(ids[np.append(0, cuts)] if len(ids) else ids, pa.int64()),
                        spans=pa.array([x.tobytes() for x in np.split(pairs, cuts)] if len(ids) else [], pa.binary()))


def _rows(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` as byte strings, a new one from each cut on."""
    ends = np.append(cuts, len(values)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


def _values(column: pa.Array, kind: type) -> np.ndarray:
    """What ``_rows`` has packed, of all rows together."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def repeated_spans(docs: DataFrame, read: Callable, owners: Callable, window: int, group: int,
                   unit_bytes: int) -> DataFrame:
    """``(doc_id, spans)``: units covered by a window that an earlier document holds too.

    ``docs`` holds ``doc_id`` and ``text``; rows without an id take no part.  ``spans`` is a list
    of byte strings, each with (first, end) pairs of int64.

    * ``read(batch)`` gives a random value per unit, the documents' offsets in units, and a
      function that packs the units from one position to another into a byte string.
    * ``owners(strings, least, window)`` gives, for the windows of each string in turn, the least
      document that holds the window; ``least`` has the least document of each string.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    n_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    size, marks = _filter_bits(docs, read, unit_bytes, window, 2 * group, n_bytes)
    shared = docs.sparkSession.sparkContext.broadcast(marks)
    n_buckets = int(max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // BUCKET_BYTES))

    def travelling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[bytes, int] = {}
        size_of_least = 0
        for batch in portions(batches):
            units, offsets, pack = read(batch)
            _, starts, n, h = runs(units, offsets, window, 2 * group)
            slot = (h >> np.uint64(64 - size)).astype(np.int64)
            hit = np.flatnonzero(shared.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)
            doc, starts, n, h = runs(units, offsets, window, group, _inside(starts[hit], n[hit], len(units)))
            ids = longs(batch.column("doc_id"))[doc]
            strings = [pack(a, b) for a, b in zip(starts.tolist(), (starts + n + window - 1).tolist())]
            if size_of_least > REMEMBERED:
                least.clear()
                size_of_least = 0
            for s, i in zip(strings, ids.tolist()):
                if s not in least:
                    size_of_least += len(s)
                    least[s] = i
                elif least[s] > i:
                    least[s] = i
            known = np.fromiter(map(least.__getitem__, strings), np.int64, len(strings)) < ids
            strings = [b"" if k else s for s, k in zip(strings, known.tolist())]
            # All that goes to one partition is one row; a known string has only its place to tell.
            part = (np.where(known, mixed(ids.view(np.uint64)), h) % np.uint64(n_buckets)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
            sizes = np.fromiter(map(len, strings), np.int32, len(strings))[order]
            columns = {"doc_id": ids, "start": starts - offsets[doc], "windows": n, "bucket": h >> np.uint64(32)}
            yield record_batch(
                part=part[order][cuts], **{c: _rows(x[order].astype(PACKED[c]), cuts) for c, x in columns.items()},
                size=_rows(sizes, cuts),
                packed=_rows(np.frombuffer(b"".join([strings[k] for k in order.tolist()]), np.uint8), np.append(0, np.cumsum(sizes))[cuts]))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            own = [_values(batch.column(c), kind) for c, kind in PACKED.items()]
            known = own[-1] == 0
            if known.any():
                yield _spans(*(x[known].astype(np.int64) for x in own[:3]), window, None)
            rows.append([x[~known] for x in own] + [_values(batch.column("packed"), np.uint8)])
        if not rows or not sum(len(r[0]) for r in rows):
            return
        ids, starts, n, bucket, size, data = (np.concatenate([r[k] for r in rows]) for k in range(6))
        starts, n = starts.astype(np.int64), n.astype(np.int64)
        ends = np.append(0, np.cumsum(size, dtype=np.int64))
        strings = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        rows.clear()
        order = np.argsort(bucket)
        bucket = bucket[order]
        piece = np.cumsum(n[order]) // COMPARED
        ends = np.flatnonzero(np.append(bucket[1:] != bucket[:-1], True)) + 1
        cuts = np.unique(ends[np.searchsorted(ends, np.flatnonzero(piece[1:] != piece[:-1]) + 1)])
        for own in np.split(order, cuts[cuts < len(order)]):
            yield compared(ids[own], starts[own], n[own], strings.take(pa.array(own)))

    def compared(ids: np.ndarray, starts: np.ndarray, n: np.ndarray, strings: pa.Array) -> pa.RecordBatch:
        index = strings.dictionary_encode()
        which = longs(index.indices)
        least = np.full(len(index.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(least, which, ids)
        sizes = np.zeros(len(least), np.int64)
        sizes[which] = n
        owner = owners(index.dictionary.to_pylist(), least, window)
        first = np.cumsum(sizes) - sizes
        at = np.repeat(first[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return _spans(ids, starts, n, window, owner[at] < np.repeat(ids, n))

    sent = docs.mapInArrow(travelling, ", ".join(["part int", *(f"{c} binary" for c in PACKED), "packed binary"]))
    spans = sent.repartitionById(n_buckets, "part").mapInArrow(met, "doc_id long, spans binary")
    return spans.groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))


def covered(spans: list[bytes] | None, size: int) -> np.ndarray:
    """Which of a document's units the spans cover."""
    change = np.zeros(size + 1, np.int64)
    for part in spans or ():
        pairs = np.frombuffer(part, np.int64)
        np.add.at(change, pairs[::2], 1)
        np.add.at(change, pairs[1::2], -1)
    return np.cumsum(change[:-1]) > 0
