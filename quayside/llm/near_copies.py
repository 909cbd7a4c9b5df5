"""Near copies by SimHash fingerprints.

Fingerprints of 64 bits that differ in few bits differ in at most as many bytes, so they agree in
a guaranteed number of byte positions.  An inverted index lists the distinct fingerprints under
the values of their bytes at some positions; a list for one byte alone would hold a 256th of the
corpus, so each list is keyed by several at once, one fewer than must agree.  The pairs of a list have
their equal bytes tallied over all eight positions; those that reach the guaranteed minimum are
retained and verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import byte_texts, record_batch
from quayside.operators.components import least_nodes
from quayside.workspace import cut_lineage

POSITIONS = 8
#: Shingles whose bits are tallied at a time.
TALLIED = 1 << 14


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
    ends = starts[shingle:] or starts[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], seed) for a, b in zip(starts, ends)], np.uint64)
    ones = sum(np.unpackbits(hashes[k:k + TALLIED].view(np.uint8).reshape(-1, 8), axis=0, bitorder="little")
               .reshape(-1, 8, 8).sum(0, dtype=np.int64) for k in range(0, len(hashes), TALLIED))
    return int.from_bytes(np.packbits((2 * ones > len(hashes)).T, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``(doc_id, fingerprint)``: 64 bits, each set if over half of the shingles' hashes set it.

    ASCII letters count as lower case, words are parted by space and the controls 9 to 13, and
    repeated shingles count each time.  A text with fewer words has one shingle; one without
    words, or null, has fingerprint 0.
    """
    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle, seed) for t in byte_texts(batch.column("text")).to_pylist()]
            yield record_batch(doc_id=batch.column("doc_id"), fingerprint=np.array(values, np.uint64).view(np.int64))

    return docs.select("doc_id", "text").mapInArrow(computed, "doc_id long, fingerprint long")


def linked(owners: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of owners whose fingerprints ``fp`` differ in at most ``max_bits`` bits.

    ``owners`` holds distinct fingerprints, each with its ``owner``.
    """
    n_free = max_bits + 1
    free = list(combinations(range(POSITIONS), n_free))
    mask = lambda positions: ~sum(255 << 8 * p for p in positions) & (1 << 64) - 1
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    lists = F.array(*(F.struct(F.lit(k).alias("list"), F.col("fp").bitwiseAND(F.lit(signed(mask(p)))).alias("key"),
                               F.array(*map(F.lit, p)).alias("free")) for k, p in enumerate(free)))
    index = owners.select("fp", "owner", F.explode(lists).alias("at")).select("fp", "owner", "at.*")
    differs = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    tally = F.expr(" + ".join(
        f"int(((a.fp ^ b.fp) & shiftleft(255L, {8 * p})) = 0)" for p in range(POSITIONS)))
    # A pair that agrees in more positions stands in several lists.  Only the first yields it: the
    # one whose free positions are the bytes that differ, filled up from the lowest positions.
    first = F.expr(" and ".join(
        f"(a.free[{k}] = {k} or ((a.fp ^ b.fp) & shiftleft(255L, 8 * a.free[{k}])) != 0)" for k in range(n_free)))
    return (index.alias("a").join(index.alias("b"), (F.col("a.list") == F.col("b.list"))
                                  & (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp"))
                                  & (tally >= POSITIONS - max_bits) & first & (F.bit_count(differs) <= max_bits))
            .select(F.col("a.owner").alias("a"), F.col("b.owner").alias("b")))


def near_copy_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints link at ``max_bits`` or fewer differing bits; ``component_id`` is the smallest
    ``doc_id`` reachable over links, its own included.  Texts without words have fingerprint 0
    and link like any other.  A repeated row gives its result again; rows without an id belong to
    the component of their fingerprint (null if no row there has an id).  Other columns are
    ignored; an empty table gives an empty result.
    """
    found = cut_lineage(fingerprints(docs, shingle, seed))
    owners = cut_lineage(found.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("owner"))
                         .where("owner is not null"))
    components = least_nodes(linked(owners, max_bits), "a", "b")
    label = (owners.join(components, F.col("owner") == F.col("node"), "left")
                   .select(F.col("fp").alias("fingerprint"), F.coalesce("component", "owner").alias("component_id")))
    return found.join(label, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
