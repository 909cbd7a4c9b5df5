"""SimHash fingerprints and groups against direct computation over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from quayside.llm.near_copies import fingerprint, linked, near_copy_groups


def plain_fingerprint(text: str, shingle: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    if not words:
        return 0
    parts = [" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i, x in values.items():
            for j, y in values.items():
                if (x ^ y).bit_count() <= max_bits and label[i] < label[j]:
                    label[j] = label[i]
                    changed = True
    return label


def test_fingerprint():
    for text in ("", " \n", "Éa Bc", "one", "one two three", "one two three four", "x " * 400 + "Y z", "ß Ä b c d e"):
        assert fingerprint(text.encode(), 3, 42) == plain_fingerprint(text)


def test_links_between_fingerprints(spark):
    rnd = random.Random(1)
    centre = rnd.getrandbits(64)
    values = {centre ^ 1 << a ^ 1 << b for a in range(0, 64, 3) for b in range(0, 64, 7)} | {
        rnd.getrandbits(64) for _ in range(50)} | {0, 1, 2**63, 2**64 - 1}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    owners = spark.createDataFrame([(v, k) for k, v in enumerate(signed)], "fp long, owner long")
    for max_bits in (1, 2, 3):
        got = [tuple(sorted(r)) for r in linked(owners, max_bits).collect()]
        mask = (1 << 64) - 1
        expected = {(i, j) for i, x in enumerate(signed) for j, y in enumerate(signed[:i])
                    if ((x ^ y) & mask).bit_count() <= max_bits}
        assert len(got) == len(set(got)) and set(got) == {tuple(sorted(p)) for p in expected}


def test_groups(spark):
    """Made-up texts: edited copies, copies, short and odd ones."""
    rnd = random.Random(3)
    words = [f"w{k}" for k in range(500)]
    base = rnd.choices(words, k=600)
    texts = {}
    for i in range(60):
        edited = list(base)
        edited[rnd.randrange(600)] = "edit"
        texts[i] = " ".join(edited if i % 3 else rnd.choices(words, k=5))
    texts |= {70: "", 71: "\t", 72: None, 73: texts[0], 74: texts[1].upper(), 75: "a", 76: "A"}
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in texts.items()] + [(73, texts[0], "x", 5), (None, texts[0], "", 1)],
                                 "doc_id long, text string, fingerprint string, component_id int")
    got = near_copy_groups(docs).collect()
    expected = groups({i: plain_fingerprint(t or "") for i, t in texts.items()}, 2)
    assert len(got) == len(texts) + 2
    for row in got:
        assert row.component_id == expected[0 if row.doc_id is None else row.doc_id]
    assert near_copy_groups(docs.limit(0)).collect() == []
