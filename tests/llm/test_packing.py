"""Packed pieces against the tokenizer itself, and an exact round trip of every sequence."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from quayside.llm.packing import Encoder, pack_patterns, packed

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a", " a", "a ", "a  b", "a\n b", "don't  'll\t\tx", "Ünï  çødé 12345 x²", "<|endoftext|> x<|endoftext|>", "a b\nc d\n\ne",
       "  x y", "a\x1cb c\x1f d", "　x y", "!?a,b 's 'S", "汉字 かな 🙂🙂 é", "x" * 3000]


def test_ids():
    tokenizer = Tokenizer.from_file(PATH)
    encode, rnd = Encoder(PATH), random.Random(0)
    texts = ODD + ["".join(rnd.choices("ab é\n\t'sS1,  ", k=40)) for _ in range(2000)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_runs():
    """Runs that the faster library can't take."""
    tokenizer, encode = Tokenizer.from_file(PATH), Encoder(PATH)
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "x y " + "ab" * 100_000 + "\t" * 5000, "\u3000" * 3000 + "x"):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_patterns_place_everything():
    rnd = random.Random(1)
    for size in (8, 100):
        histogram = {k: rnd.randint(1, 10**9) for k in rnd.sample(range(1, size + 1), size // 2)}
        placed = defaultdict(int)
        for packs, lengths in pack_patterns(histogram, size):
            assert packs > 0 and sum(lengths) <= size
            for length in lengths:
                placed[length] += packs
        assert placed == histogram


def test_round_trip(spark):
    """Made-up texts, some longer than a sequence, some repeated."""
    rnd = random.Random(4)
    texts = dict(enumerate(ODD + [None] + [" ".join(rnd.choices(["one", "two", "xyzzy"], k=rnd.randint(1, 300))) for _ in range(300)]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(3, texts[3], 0), (None, "x", 0)],
                                 "doc_id long, text string, offset int")
    got = packed(docs, PATH, 128).collect()
    tokenizer = Tokenizer.from_file(PATH)
    covered, sequences = defaultdict(int), defaultdict(list)
    for r in got:
        ids = tokenizer.encode((texts[r.doc_id] if r.doc_id is not None else "x") or "", add_special_tokens=False).ids + [1]
        own = ids[r.start:r.start + r.length]
        assert len(own) == r.length and len(ids) == r.doc_tokens
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, n in covered.items():
        assert n == (len(tokenizer.encode((texts[i] if i is not None else "x") or "", add_special_tokens=False).ids) + 1) * (1 + (i == 3))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 128
    assert set(covered) == {None, *texts}
    assert sum(covered.values()) / (128 * len(sequences)) > 0.95
    assert packed(docs.limit(0), PATH, 128).collect() == []
