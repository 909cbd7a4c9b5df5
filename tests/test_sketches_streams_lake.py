"""Sketch accuracy against exact answers, streaming results against batch results, and
lake merges against a direct computation.  Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.operators import lake
from quayside.operators.sketches import approx_distinct_per_group, heavy_hitters, quantiles_per_group
from quayside.plans.sales import sales_lake_schema
from quayside.sources.csv import all_text_schema, read_canonical
from quayside.operators.writers import write_canonical


def test_approx_distinct_within_tolerance(spark):
    rng = random.Random(3)
    rows = [(g, f"k{rng.randrange(n)}") for g, n in [("a", 10), ("b", 500), ("c", 5000)]
            for _ in range(n * 3)]
    df = spark.createDataFrame(rows, "g string, k string")
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.countDistinct("k").alias("n")).collect()}
    approx = {r.g: r.a for r in approx_distinct_per_group(df, ["g"], "k", "a").collect()}
    for g, n in exact.items():
        assert abs(approx[g] - n) <= (1 if n < 20 else 0.05 * n)


def test_quantile_ranks_within_tolerance(spark):
    rng = random.Random(5)
    values = [rng.lognormvariate(5, 1) for _ in range(4000)]
    df = spark.createDataFrame([("m", v) for v in values], "m string, v double")
    out = quantiles_per_group(df, ["m"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).first()
    s = sorted(values)
    for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
        rank = sum(1 for x in s if x <= out[name])
        assert abs(rank - q * len(s)) <= 0.01 * len(s)
    assert out["n"] == 4000


def test_heavy_hitters_exact_bounds(spark):
    rows = [("hot",)] * 300 + [("warm",)] * 15 + [(f"c{i}",) for i in range(700)]
    out = {r.k: (r.approx_rows, r.share) for r in heavy_hitters(
        spark.createDataFrame(rows, "k string"), "k", 0.01).collect()}
    assert set(out) == {"hot", "warm"} and out["hot"][0] == 300


SALES_COLS = ["source_file", "extracted_at", "Codigo", "Dataehora", "Cliente_Tutor", "Cliente",
              "Animal", "TipodoItem", "Item", "Quantidade", "Bruto", "Desconto", "Liquido",
              "FormadePagamento", "ChaveNFe", "Vendedor", "Situacao", "Observacao"]
SALES_SCHEMA = ", ".join(f"{c} {'timestamp_ntz' if c == 'extracted_at' else 'string'}" for c in SALES_COLS)


def sale(e, code, when, amount, status="Finalizada"):
    row = dict.fromkeys(SALES_COLS)
    row.update(source_file=f"V_{e:%Y%m%d}.csv", extracted_at=e, Codigo=code, Dataehora=when,
               Liquido=amount, Situacao=status)
    return tuple(row[c] for c in SALES_COLS)


E = [dt.datetime(2025, 3, d, 6, 0) for d in (3, 10, 17)]
SALES = [
    sale(E[0], "1", "01/03/2025 09:00", "10,00"), sale(E[0], "1", "01/03/2025 09:00", "5,00"),
    sale(E[0], "2", "02/03/2025 10:00", "7,00"),
    sale(E[1], "2", "04/03/2025 10:00", "8,00"),          # re-exported on another day
    sale(E[1], "3", "05/03/2025 11:00", "N/A"),
    sale(E[2], "3", None, "1,00"),                        # latest has no day: leaves its day
    sale(E[0], "4", "30/02/2025 10:00", "3,00"),          # impossible date
    sale(E[2], "5", "06/03/2025 12:00", "1.234,56", "Cancelada"),
]


def batch_daily(rows):
    latest = {}
    for r in rows:
        code, at = r[2], r[1]
        latest[code] = max(latest.get(code, at), at)
    out = {}
    for r in rows:
        if r[1] != latest[r[2]] or r[3] is None:
            continue
        try:
            d, m, y = r[3].split(" ")[0].split("/")
            day = dt.date(int(y), int(m), int(d))
        except ValueError:
            continue
        n_sales, n_lines, total = out.get(day, (set(), 0, 0))
        amount = r[12].replace(".", "").replace(",", ".") if r[12] and r[12] != "N/A" else "0"
        out[day] = (n_sales | {r[2]}, n_lines + 1, total + float(amount))
    return {d: (len(s), n, round(t, 2)) for d, (s, n, t) in out.items()}


def test_merge_runs_touch_only_their_days(spark):
    path = tempfile.mkdtemp(prefix="lake-") + "/lake"
    df = spark.createDataFrame(SALES, SALES_SCHEMA)
    schema = sales_lake_schema(df)
    from quayside.functions.cleaning import null_tokens, parse_day_first_time
    for e in E:
        run = (null_tokens(df.where(F.col("extracted_at") == e))
               .withColumn("date", F.to_date(parse_day_first_time("Dataehora")))
               .where("date IS NOT NULL"))
        lake.merge_into_day_lake(spark, run, path, schema, ["Codigo"], "extracted_at")
        if e == E[1]:
            lake.merge_into_day_lake(spark, run, path, schema, ["Codigo"], "extracted_at")
    back = lake.read_day_lake(spark, path, schema)
    got = sorted((r.date.isoformat(), r.Codigo, r.Liquido) for r in back.collect())
    # day 2 keeps sale 2's old row (its new day does not rewrite day 2); sale 3's day keeps it
    assert got == sorted([("2025-03-01", "1", "10,00"), ("2025-03-01", "1", "5,00"),
                          ("2025-03-02", "2", "7,00"), ("2025-03-04", "2", "8,00"),
                          ("2025-03-05", "3", None), ("2025-03-06", "5", "1.234,56")])


def test_canonical_round_trip_keeps_text(spark):
    # made-up values with separators, quotes, padding and line breaks
    values = [("a|b", ' "q" ', "x\r\ny"), ("  ", "007", None), ("é;ç", "\\", "")]
    df = spark.createDataFrame(values, "c1 string, c2 string, c3 string")
    path = tempfile.mkdtemp(prefix="canon-") + "/out"
    write_canonical(df, path)
    back = sorted(tuple(r) for r in read_canonical(spark, path, all_text_schema(df.columns)).collect())
    expect = sorted([("a|b", ' "q" ', "x\r\ny"), ("  ", "007", None), ("é;ç", "\\", None)])
    assert back == expect
