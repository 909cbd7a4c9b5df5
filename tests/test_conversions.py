"""Conversions, day files, snapshots and debts on made-up rows, with results written by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from quayside.operators import writers
from quayside.plans import conversions, sales
from quayside.sources.csv import read_canonical

CSV = 'code,n,x,flag,when,note\n007,1,1.5,True,2026-01-05,"a, ""b"""\n8,NA,-2,false,,\n,+3,1e3,TRUE,x,None\n'


def csv_file() -> str:
    path = Path(tempfile.mkdtemp(prefix="csv-"), "in.csv")
    path.write_text(CSV)
    return str(path)


def test_types_are_inferred_from_all_values(spark):
    got = [tuple(r) for r in conversions.inferred_types(spark, csv_file()).collect()]
    assert got == [(1, "code", "bigint"), (2, "n", "bigint"), (3, "x", "double"), (4, "flag", "boolean"), (5, "when", "string"), (6, "note", "string")]


def test_csv_to_parquet_and_orc(spark):
    typed = conversions.csv_to_parquet(spark, csv_file(), tempfile.mkdtemp(prefix="out-"))
    assert [tuple(r) for r in typed.collect()] == [(7, 1, 1.5, True, "2026-01-05", 'a, "b"'), (8, None, -2.0, False, None, None), (None, 3, 1000.0, True, "x", None)]
    text = conversions.csv_to_orc(spark, csv_file(), tempfile.mkdtemp(prefix="out-"))
    assert [tuple(r) for r in text.collect()] == [("007", "1", "1.5", "True", "2026-01-05", 'a, "b"'), ("8", None, "-2", "false", None, None), (None, "+3", "1e3", "TRUE", "x", None)]


def test_parquet_to_csv(spark):
    df = spark.createDataFrame([("a", -23.55, 2.0, True, dt.date(2026, 1, 5), None)], "s string, x double, y double, b boolean, d date, n string")
    assert [tuple(r) for r in conversions.parquet_to_csv_file(spark, df, tempfile.mkdtemp(prefix="out-")).collect()] == [("a", "-23.55", "2", "True", "2026-01-05", None)]


def test_the_manifest_counts_each_day(spark):
    rows = spark.createDataFrame([(dt.date(2026, 1, 5),)] * 2 + [(dt.date(2026, 1, 6),)], "date date")
    assert sorted(map(tuple, sales.manifest(rows).collect())) == [(dt.date(2026, 1, 5), "date=2026-01-05", 2), (dt.date(2026, 1, 6), "date=2026-01-06", 1)]


def test_long_tables_are_written_in_several_files(spark, monkeypatch):
    """Made-up rows with line breaks, whose files Spark can only read whole."""
    monkeypatch.setattr(writers, "ROWS_PER_FILE", 10)
    path = tempfile.mkdtemp(prefix="canon-") + "/out"
    df = spark.range(35).selectExpr("concat(id, '\\n|') AS x").coalesce(1)
    writers.write_canonical(df, path)
    assert len(list(Path(path).glob("part-*.csv"))) == 4
    assert sorted(read_canonical(spark, path).collect()) == sorted(df.collect())
