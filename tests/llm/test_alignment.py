"""Aligned tokens of made-up texts against the tokenizers run on whole texts and byte ranges compared in pairs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from quayside.llm.alignment import token_links

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [None, "", " ", "a", " a", "a ", "a  b", "a\n b", "a\n\n\nb \r\n c\r", "don't  'll\t\tx", "Ünï  çødé 12345 x²", "<|endoftext|> x</s><s>", "a▁b", "汉字 かな 🙂🙂 é",
       "x\x00y \x1c z\x1f", "{\r }\r\n", "a b 　 c d", "ab" * 400, " " * 3000 + "x", "\n" * 500]


def whole(text: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor) -> tuple[list, list]:
    """Token ids with their byte ranges in a space and the text."""
    if not text:
        return [], []
    encoded = a.encode(" " + text, add_special_tokens=False)
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in letters} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in letters)}
    tokens_a = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in encoded.ids]
    tokens_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if any(b"".join(t for _, t in own) != (" " + text).encode() for own in (tokens_a, tokens_b)):
        return [], []
    out = []
    for own in (tokens_a, tokens_b):
        at, ranges = 0, []
        for i, t in own:
            ranges.append((i, at, at + len(t)))
            at += len(t)
        out.append(ranges)
    return out[0], out[1]


def test_links(spark):
    a, b, rnd = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES), random.Random(8)
    a.encode_special_tokens = True
    texts = ODD + ["".join(rnd.choices(["ab", " ", " ", "é", "\n", "\r", "'s", "S1", ",", "ing", "  ", "tokenizer", "\t", "{"], k=30)) for _ in range(300)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0), (None, "tokenizer", 0)]
    own, held = [], Counter()
    for i, text, _ in rows:
        ta, tb = whole(text, a, b)
        cuts = sorted({e for *_, e in ta} & {e for *_, e in tb})
        group = lambda end: next(k for k, cut in enumerate(cuts) if end <= cut)
        by_group = defaultdict(lambda: ([], []))
        for side, tokens in enumerate((ta, tb)):
            for token, _, end in tokens:
                by_group[group(end)][side].append(token)
        links = [(x, y) for xs, ys in by_group.values() for x in xs for y in ys]
        held.update(set(links))
        text_form = ";".join(f"{','.join(map(str, by_group[k][0]))}|{','.join(map(str, by_group[k][1]))}" for k in range(len(cuts)))
        own.append((i, len(ta), len(tb), len(cuts), links, hashlib.sha256(text_form.encode()).hexdigest() if ta else ""))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    want = [(i, n_a, n_b, n, len(links), sum(held[link] == most[link[0]] for link in links), sum(held[link] for link in links), digest)
            for i, n_a, n_b, n, links, digest in own]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    got = [tuple(r) for r in token_links(docs, BYTES, PIECES).collect()]
    key = lambda r: (r[0] is None, r)
    assert sorted(got, key=lambda r: (r[0] is None, r[0] or 0)) == sorted(want, key=lambda r: (r[0] is None, r[0] or 0))
    assert sum(w[4] > 0 for w in want) > 300
    assert token_links(docs.limit(0), BYTES, PIECES).collect() == []
