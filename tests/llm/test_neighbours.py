"""Nearest vectors against an exact search."""

from __future__ import annotations

import numpy as np

from quayside.llm.neighbours import nearest


def test_recall_and_ties(spark):
    rnd = np.random.default_rng(1)
    centres = rnd.standard_normal((20, 32))
    x = (centres[rnd.integers(0, 20, 3000)] + 0.7 * rnd.standard_normal((3000, 32))).astype(np.float32)
    x[500:900] = x[500]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(5000, None, ""), (5050, [0.0] * 32, ""), (5100, [float("nan")] * 32, ""), (5150, [None] + [1.0] * 31, ""),
           (5200, [float("inf")] * 32, ""), (5250, [1.0, 2.0], ""), (5251, [2.0, 4.0], ""), (5300, [], ""), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank string")
    got = {}
    for r in nearest(table, table.where("vec_id % 50 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert {r[1] for r in got.pop(5250)} == {5251}
    assert set(got) == set(range(0, 3000, 50))
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    found = 0
    for q, rows_ in got.items():
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        exact = np.lexsort((np.arange(3000), -cosine))[:5]
        rows_.sort()
        assert [r[0] for r in rows_] == [1, 2, 3, 4, 5]
        assert all(abs(s - unit[i] @ unit[q]) < 1e-12 for _, i, s in rows_)
        found += len({i for _, i, _ in rows_} & set(exact.tolist()))
        if 500 <= q < 900:
            assert [i for _, i, _ in rows_] == exact.tolist()
    assert found / (5 * len(got)) >= 0.95
    assert nearest(table.limit(0), table, 5).collect() == []
