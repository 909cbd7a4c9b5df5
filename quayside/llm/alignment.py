"""Aligning two tokenizers' tokens: which token of one covers the same text as which of the other.

The byte offsets at which tokens of both end cut a text into groups; within a group every token of
one is linked with every token of the other.  How many documents of a corpus hold a pair of ids
linked tells which id of the second vocabulary stands for an id of the first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.batches import portions, record_batch
from quayside.llm.packing import PATTERN, byte_ranks
from quayside.workspace import new_work_dir

#: Neither vocabulary has a token that reaches from other characters into a space.
SPACE = re.compile(r"(?<=\S) ")
#: Where a space lies beside other white space, only the first of them parts a text.
WIDE_SPACE = re.compile(r" \s|\s ")
#: Parts aligned at a time, since their tokens and offsets need far more memory than their text.
PARTS_AT_ONCE = 20_000
BROADCAST_PAIRS = 2_000_000
#: Longer parts go through the tokenizer itself, which takes runs of any length.
LONG_PART = 200


class Aligned(NamedTuple):
    """The tokens of some parts of texts, ``sizes[k]`` and ``texts[k]`` being those of part k.

    ``sizes`` counts tokens of both vocabularies, groups and links; ``links`` holds all parts' linked
    ids as ``a << 32 | b``; ``texts`` the groups' ids, or None where the vocabularies' bytes differ.
    """

    sizes: np.ndarray
    links: np.ndarray
    texts: list[str | None]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, so many as its size, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def parted(text: str) -> list[str]:
    """Parts of a text that were parted by single spaces, each of which belongs to the part behind it."""
    return SPACE.split(text) if WIDE_SPACE.search(" " + text) else text.split(" ")


class Aligner:
    """Aligns the tokens of ``byte_path``, a byte-level vocabulary, with those of ``piece_path``, a
    vocabulary of pieces that puts a space before a text.  Strings of special tokens are plain text."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self._tokenizer = Tokenizer.from_file(byte_path)
        self._tokenizer.encode_special_tokens = True
        ranks = byte_ranks(self._tokenizer)
        self._fast = tiktoken.Encoding("corpus", pat_str=PATTERN, special_tokens={}, mergeable_ranks=ranks)
        self._pieces = sp = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self._a_bytes = {i: token for token, i in ranks.items()}
        self._b_bytes = {i: bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i)
                         else sp.id_to_piece(i).replace("▁", " ").encode() for i in range(sp.get_piece_size())}
        self._space = sp.piece_to_id("▁")
        # Ids as text, b's after a's, with the mark that follows inside a group and at an end.
        self._n_a = 1 + max(self._a_bytes)
        self._ids = [f"{i}{mark}" for n, end in ((self._n_a, "|"), (len(self._b_bytes), ";")) for i in range(n) for mark in (",", end)]
        self._sizes = [np.array([len(own.get(i, b"")) for i in range(1 + max(own))]) for own in (self._a_bytes, self._b_bytes)]

    def _tokens(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both vocabularies' ids of each part with a space before it; none where the pieces' bytes
        differ from it, as they do for some characters.  Byte-level tokens are always the text itself."""
        a = [self._fast.encode_ordinary(" " + part) if len(part) < LONG_PART
             else self._tokenizer.encode(" " + part, add_special_tokens=False).ids for part in parts]
        b = [own or [self._space] for own in self._pieces.encode(parts, num_threads=1)]
        if not self._same(b, parts):
            for k, part in enumerate(parts):
                if not self._same([b[k]], [part]):
                    a[k] = b[k] = []
        return a, b

    def _same(self, tokens: list[list[int]], parts: list[str]) -> bool:
        # No text in UTF-8 holds the byte between the parts.
        return b"\xff".join(b"".join(map(self._b_bytes.__getitem__, own)) for own in tokens) == b"\xff".join(
            [b" " + part.encode() for part in parts])

    def __call__(self, parts: list[str]) -> Aligned:
        """The tokens of each of ``parts`` with a space before it."""
        some = [self._align(parts[k:k + PARTS_AT_ONCE]) for k in range(0, max(len(parts), 1), PARTS_AT_ONCE)]
        return Aligned(np.concatenate([own.sizes for own in some], axis=1), np.concatenate([own.links for own in some]),
                       [text for own in some for text in own.texts])

    def _align(self, parts: list[str]) -> Aligned:
        a_parts, b_parts = self._tokens(parts)
        a, b = (np.fromiter(chain.from_iterable(own), np.int64) for own in (a_parts, b_parts))
        # The parts lie one after another, so their ends are ends of both.
        ends_a, ends_b = (dict(zip(np.cumsum(size[own]).tolist(), range(1, len(own) + 1))) for size, own in zip(self._sizes, (a, b)))
        common = sorted(ends_a.keys() & ends_b.keys())
        to_a, to_b = (np.fromiter(map(ends.__getitem__, common), np.int64, len(common)) for ends in (ends_a, ends_b))
        n_a, n_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        n_links = n_a * n_b
        group = np.repeat(np.arange(len(common)), n_links)
        within = ranges(np.zeros_like(n_links), n_links)
        links = a[(to_a - n_a)[group] + within // n_b[group]] << 32 | b[(to_b - n_b)[group] + within % n_b[group]]

        own_a, own_b = (np.fromiter(map(len, own), np.int64, len(parts)) for own in (a_parts, b_parts))
        group_end = np.searchsorted(to_a, np.cumsum(own_a), side="right")
        link_end = np.concatenate([[0], np.cumsum(n_links)])[group_end]
        sizes = np.stack([own_a, own_b, np.diff(group_end, prepend=0), np.diff(link_end, prepend=0)])
        # A group's text is its a tokens, then its b tokens, each with the mark behind it.
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[to_a - 1] = last_b[to_b - 1] = 1
        order = np.argsort(np.concatenate([np.repeat(np.arange(len(common)), n_a), np.repeat(np.arange(len(common)), n_b)]), kind="stable")
        marked = np.concatenate([2 * a + last_a, 2 * (self._n_a + b) + last_b])[order]
        written, ends = list(map(self._ids.__getitem__, marked.tolist())), np.cumsum(own_a + own_b).tolist()
        texts = ["".join(written[i:j])[:-1] if j > i else None for i, j in zip([0, *ends], ends)]
        return Aligned(sizes, links, texts)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def alignments(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Each text's counts of tokens, groups and links, a digest of its groups, and its distinct ``pairs``
    of linked ids with their ``times``."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(byte_path, piece_path)
        for batch in portions(batches):
            numbers: dict[str, int] = {}
            own = [[numbers.setdefault(part, len(numbers)) for part in parted(text)] if text else []
                   for text in batch.column("text").to_pylist()]
            aligned = align(list(numbers))
            groups = [None if any(aligned.texts[p] is None for p in parts) else ";".join(map(aligned.texts.__getitem__, parts))
                      for parts in own]
            own = [[] if text is None else parts for parts, text in zip(own, groups)]
            parts = np.fromiter(chain.from_iterable(own), np.int64)
            text = np.repeat(np.arange(len(own)), list(map(len, own)))
            sizes = [np.bincount(text, size[parts], len(own)).astype(np.int64) for size in aligned.sizes]

            # Pairs get numbers, so that a text and a pair make one sortable key.
            pairs, number = np.unique(aligned.links, return_inverse=True)
            n_links = aligned.sizes[3]
            linked = number[ranges((np.cumsum(n_links) - n_links)[parts], n_links[parts])]
            keys, times = np.unique(np.repeat(text, n_links[parts]) * len(pairs) + linked, return_counts=True)
            per_text = np.bincount(keys // max(len(pairs), 1), minlength=len(own))
            yield record_batch(
                doc_id=batch.column("doc_id"), row=batch.column("row"),
                groups_sha256=[hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
                **dict(zip(("n_a", "n_b", "n_groups", "n_links"), sizes)),
                pairs=_lists(pairs[keys % max(len(pairs), 1)], per_text), times=_lists(times.astype(np.int64), per_text))

    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        found, "doc_id long, row long, groups_sha256 string, n_a long, n_b long, n_groups long, n_links long, "
               "pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, n_docs, best)``: how many texts hold a pair of ids linked, and whether no other pair of
    the same first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("n_docs").alias("most"))
    return (counts.withColumn("first", first).join(most, "first")
                  .select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")))


def token_links(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How well two tokenizers' tokens correspond in each text of ``docs``.

    ``n_a``, ``n_b``: tokens of either; ``n_groups``: parts between common token ends; ``n_links``:
    linked pairs of tokens; ``n_best``: links whose pair of ids is linked in as many documents as any
    pair of its first id; ``count_sum``: the documents that hold the pair linked, added up over the
    links; ``groups_sha256``: digest of the groups' ids.

    A null or empty text, and one that either tokenizer doesn't give back byte for byte, has no tokens:
    zeros and an empty digest.  Repeated rows count as documents of their own, also without an id;
    other columns are ignored; an empty table gives an empty result.  The counts of pairs go to all
    tasks while there are at most ``BROADCAST_PAIRS``, 24 bytes each; more are joined by a shuffle.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "alignment")
    alignments(docs, byte_path, piece_path).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    pair_counts(texts).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = texts.select("row", F.expr("inline(arrays_zip(pairs, times))"))
    sums = links.join(counts, links["pairs"] == counts["pair"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return texts.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *filled, "groups_sha256")
