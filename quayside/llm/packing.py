"""Packing tokenised documents into sequences of bounded length.

Texts become tokens in tasks; documents longer than a sequence are cut.  The pieces' lengths form
a histogram with at most as many bins as a sequence has tokens, and only that goes to the driver.
There, lengths are placed longest first, each into the shortest packs that still have room, and
whole groups of equal packs are filled at once, so the work depends on the histogram alone.  The
resulting patterns go back to the pieces by their rank within their length.
"""

from __future__ import annotations

import base64
import heapq
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.batches import record_batch
from quayside.workspace import cut_lineage

END_OF_DOCUMENT = 1
#: Pieces of one length are ranked in groups of about so many, and 64 groups at least, so that no
#: length is ranked in one task.
RANKED, LEAST_GROUPS = 100_000, 64
#: Runs of white space or other characters from this length on go through the tokenizer itself.
LONG_RUN = re.compile(r"\s{1000}|\S{1000}")
#: Encoded words a worker keeps before it starts anew.
KEPT_WORDS = 500_000
#: How byte-level BPE vocabularies of this family part a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The byte strings of a byte-level BPE vocabulary with their ids, added tokens left out."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {
        chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    return {bytes(byte_of[c] for c in token): i
            for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if all(c in byte_of for c in token)}


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit numbers, remembering each word.

    Words begin at single spaces, where a byte-level vocabulary never merges across; a text with
    longer runs of white space is encoded in one piece.  A text with the string of an added token,
    such as ``<|endoftext|>``, goes through the tokenizer itself, which has an id for it.
    """

    def __init__(self, tokenizer_path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, special_tokens={},
                                           mergeable_ranks=byte_ranks(self._tokenizer))

    def _ids(self, text: str) -> bytes:
        if len(text) >= 1000 and LONG_RUN.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        value = self[word] = self._ids(" " + word)
        return value

    def __call__(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *words = text.split(" ")
        if any(not w or w[0].isspace() or w[-1].isspace() for w in words) or first[-1:].isspace():
            return self._ids(text)
        if len(self) > KEPT_WORDS:
            self.clear()
        return self._ids(first) + b"".join(map(self.__getitem__, words))


def pieces(docs: DataFrame, tokenizer_path: str, size: int) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens)`` of every piece of every document."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                rows += [(k, a, min(size, total - a), zlib.crc32(ids[4 * a:4 * (a + size)]), total)
                         for a in range(0, total, size)]
            at, *own = np.array(rows, np.int64).reshape(-1, 5).T.copy()
            yield record_batch(doc_id=batch.column("doc_id").take(pa.array(at)),
                               **dict(zip(("start", "length", "ids_crc32", "doc_tokens"), own)))

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many packs have which lengths: ``(packs, lengths)``, all of the histogram placed."""
    room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    most: list[int] = []

    def put(free: int, packs: int, lengths: tuple[int, ...]) -> None:
        if free not in room:
            room[free] = []
            heapq.heappush(most, -free)
        room[free].append((packs, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not most or -most[0] < length:
                put(size - length, left, (length,))
                break
            free = -most[0]
            packs, lengths = room[free].pop()
            if not room[free]:
                del room[free]
                heapq.heappop(most)
            # Packs of one pattern take as many copies of the length at once as fit.
            copies = min(free // length, max(1, left // packs))
            filled = min(packs, left // copies)
            if filled < packs:
                put(free, packs - filled, lengths)
            put(free - copies * length, filled, lengths + (length,) * copies)
            left -= filled * copies
    return [x for group in room.values() for x in group]


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """``(length, first rank, end rank, first sequence, offset)``: where pieces of a length go."""
    out, placed, sequence = [], {}, 0
    for packs, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = placed.get(length, 0)
            out.append((length, rank, rank + packs, sequence, offset))
            placed[length] = rank + packs
            offset += length
        sequence += packs
    return out


def packed(docs: DataFrame, tokenizer_path: str, size: int = 2048) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    A document is its text's token ids followed by the end-of-document id, cut into pieces of
    ``size`` and a rest: ``start`` and ``length`` within the document, ``ids_crc32`` of its ids as
    little-endian 32-bit numbers, and ``doc_tokens``, the document's length.  Sequences hold at
    most ``size`` tokens without gaps from offset 0.

    A null or empty text is the end-of-document id alone.  Strings of added
    tokens have those tokens' ids.  Repeated rows and rows without an id are packed like any other; other
    columns are ignored; an empty table gives an empty result.
    """
    found = cut_lineage(pieces(docs, tokenizer_path, size))
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(max(LEAST_GROUPS, found.count() // RANKED)))
    found = found.withColumn("rank_group", group)
    counts = found.groupBy("length", "rank_group").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = slots(pack_patterns(histogram, size))
    spark = docs.sparkSession
    patterns = spark.createDataFrame(places, "length long, low long, high long, first long, offset long")
    before = counts.select("length", "rank_group", (F.sum("n").over(
        Window.partitionBy("length").orderBy("rank_group")) - F.col("n")).alias("before"))
    ranked = (found.withColumn("own", F.row_number().over(
                  Window.partitionBy("length", "rank_group").orderBy("doc_id", "start")) - 1)
              .join(before, ["length", "rank_group"])
              .withColumn("rank", F.col("own") + F.col("before")))
    return (ranked.join(F.broadcast(patterns), "length")  # a few rows for each length
                  .where("rank >= low and rank < high")
                  .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                          (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"))
