"""The filter audit against applying the filters one after another to every made-up document."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from quayside.llm.filter_audit import COUNTS, filter_interactions


def failed(text: str, earlier: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             bool(re.search(r"[#$%&*|]", text)), earlier]
    return "".join(f for f, fails in zip("ABCDE", tests) if fails)


def test_every_order(spark):
    rnd = random.Random(2)
    words = [f"w{i}é" for i in range(400)]
    texts = [None, "", "X", " ".join(words), " ".join(words[:120] * 2), "A" * 20 + " ".join(words), " ".join(words) + "\x0b$"]
    rows = [(i, rnd.choice(texts), rnd.choice([None, "", "a", "b"])) for i in rnd.sample(range(1000), 150)]
    rows += [rows[0], (rows[1][0], "other text", "a"), (None, texts[3], "a"), (None, None, "b")]
    labels = [(r[0], rnd.choice([0, 1, None]), rnd.choice([0, 1])) for r in rows[:100]] + [(rows[3][0], 1, 1), (5000, 1, 1), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q and i is not None}, {i for i, _, t in labels if t and i is not None}
    own = [(i, failed(t or "", i is not None and any(j is not None and j < i and (u or "") == (t or "") for j, u, _ in rows)), s or "") for i, t, s in rows]

    want = defaultdict(lambda: dict.fromkeys(COUNTS, 0))
    for part in {p for _, _, p in own}:
        docs, shapley = [(i, fails) for i, fails, p in own if p == part], defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = list(docs)
            for step, f in enumerate(order, 1):
                lost = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[f] += len(lost)
                want[part, order, step] = {
                    "kept": len(left), "removed": len(lost), "redundant": sum(f in fails for _, fails in docs) - len(lost),
                    "unique_fails": sum(fails == f for _, fails in docs), "good_lost": sum(i in good for i, _ in lost),
                    "toxic_lost": sum(i in toxic for i, _ in lost)}
        for (p, order, step), counts in want.items():
            if p == part:
                counts["shapley"] = shapley[order[step - 1]]

    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mask int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): {c: r[c] for c in COUNTS} for r in filter_interactions(docs, marks).collect()}
    assert got == dict(want) and len(got) == 3 * 600
    assert filter_interactions(docs.limit(0), marks).collect() == []
