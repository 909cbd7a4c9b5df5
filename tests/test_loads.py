"""Incremental lake loads, odd landed files, absent inputs, and addresses, with results written by hand.

All rows and file contents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.operators import lake
from quayside.operators.components import least_nodes
from quayside.operators.writers import write_plain
from quayside.plans import checks
from quayside.plans.sales import sales_lake_schema

RUNS = [dt.datetime(2026, 1, d) for d in (5, 12, 19)]
SALES = [(f"run{k}", RUNS[k], code, day) for k, code, day in [
    (0, "1", "01/01/2026 09:00"), (0, "2", "01/01/2026 10:00"), (0, "3", "02/01/2026 10:00"),
    (0, "6", "03/01/2026 10:00"),
    # Sale 1 moves to the 2nd, sale 3 loses its day, and the 1st is rewritten by sale 4 only later.
    (1, "1", "02/01/2026 09:00"), (1, "3", None), (1, "6", "04/01/2026 10:00"),
    (2, "4", "01/01/2026 12:00"), (2, "4", "01/01/2026 12:00")]]


def test_foreign_folders_in_the_lake_are_ignored(spark):
    path = tempfile.mkdtemp(prefix="lake-") + "/lake"
    df = spark.createDataFrame([("a", dt.date(2026, 1, 1)), ("b", dt.date(2026, 1, 3))], "x string, date date")
    schema = df.schema
    assert lake.read_day_lake(spark, path, schema).collect() == []
    lake.write_canonical(df, path, partition_by=["date"])
    for name in ("date=bad", "notes"):
        Path(path, name).mkdir()
        Path(path, name, "part.csv").write_text('"x"\n"z"\n')
    assert sorted(r.x for r in lake.read_day_lake(spark, path, schema).collect()) == ["a", "b"]
    assert [r.x for r in lake.read_day_lake(spark, path, schema, date_from="2026-01-02").collect()] == ["b"]


def test_plain_csv_quotes_only_where_needed(spark):
    path = tempfile.mkdtemp(prefix="plain-") + "/out"
    write_plain(spark.createDataFrame([("", None, "a b", 'c"d', "e,f")], "a string, b string, c string, d string, e string").coalesce(1), path)
    part, = Path(path).glob("part-*.csv")
    assert part.read_text() == 'a,b,c,d,e\n,,a b,"c""d","e,f"\n'


def test_components_of_long_chains(spark):
    edges = [(k, k + 1) for k in range(0, 300)] + [(k, 1000) for k in range(1001, 1100)] + [(7, 7), (None, 3), (5000, 5001), (5001, 5000)]
    got = {r.node: r.component for r in least_nodes(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == ({k: 0 for k in range(301)} | {k: 1000 for k in range(1000, 1100)} | {5000: 5000, 5001: 5000})
    assert least_nodes(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []


def test_weather_model_equals_the_weekly_summary(spark, sf0001):
    from quayside.plans.weather import weekly_summary
    checks.register_sources(spark, sf0001)
    model = next(m for m in checks.CLINIC_MODELS if m.name == "weather_summary")
    key = lambda rows: sorted((r.city, r.semana, r.n_days, r.tempmin_min, round(r.temp_avg, 9), r.tempmax_max) for r in rows)
    assert key(spark.sql(model.sql).collect()) == key(weekly_summary(spark, sf0001).collect())
    amounts = spark.createDataFrame([("1", RUNS[0], None, None, None, x) for x in ("1.234,5", "12.34", "7", "x")],
                                    "Codigo string, extracted_at timestamp, Cliente_Tutor string, Situacao string, Dataehora string, Liquido string")
    amounts.createOrReplaceTempView("sale_export")
    got = spark.sql(next(m for m in checks.CLINIC_MODELS if m.name == "stg_sales").sql).select(F.col("net").cast("string")).collect()
    assert [r[0] for r in got] == ["1234.50", None, "7.00", None]


def test_rows_without_a_code_and_late_extractions(spark):
    path = tempfile.mkdtemp(prefix="lake-") + "/lake"
    rows = [("run1", RUNS[1], None, "01/01/2026 09:00"), ("run1", RUNS[1], "1", "01/01/2026 09:00"), ("run0", RUNS[0], None, "01/01/2026 10:00"),
            ("run0", RUNS[0], "1", "03/01/2026 10:00"), ("run0", RUNS[0], "2", "03/01/2026 10:00")]
    sales = spark.createDataFrame(rows, "source_file string, extracted_at timestamp_ntz, Codigo string, Dataehora string")
    dated = sales.withColumn("date", F.to_date(F.try_to_timestamp("Dataehora", F.lit("dd/MM/yyyy HH:mm"))))
    for name in ("run1", "run0", "run0"):
        days = lake.merge_into_day_lake(spark, dated.where(F.col("source_file") == name), path, sales_lake_schema(sales), ["Codigo"], "extracted_at",
                                        clear_left_days=True, keep_null_keys=True)
    assert [d.day for d in days] == [1, 3]
    back = lake.read_day_lake(spark, path, sales_lake_schema(sales)).collect()
    assert sorted((r.date.day, r.Codigo or "", r.source_file) for r in back) == [(1, "", "run0"), (1, "", "run1"), (1, "1", "run1"), (3, "2", "run0")]
