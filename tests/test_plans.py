"""Plan shapes: pruned scans, pushed filters, partition pruning and no Python in hot paths."""

from __future__ import annotations

import tempfile
from quayside.operators.writers import write_canonical
from quayside.plans import sales, weather


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_needed_columns_without_python(spark, sf001):
    plan = plan_of(sales.daily_sales_totals(spark, sf001))
    assert "ReadSchema: struct<extracted_at:timestamp_ntz,Codigo:string,Dataehora:string,Liquido:string>" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lake_read_prunes_day_partitions(spark, sf001):
    df = sales.scan_partitioned_lake(spark, sf001, "2025-03-01", "2025-03-31")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(date" in plan and "2025-03-01" in plan
    files = {r[0] for r in df.selectExpr("input_file_name()").distinct().collect()}
    assert files and all("date=2025-03-" in f for f in files)


def test_weather_filter_reaches_scan(spark, sf001):
    plan = plan_of(weather.weather_sales_daily(spark, sf001))
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,Assis)]" in plan


def test_upsert_uses_partial_aggregation_not_a_window(spark, sf001):
    plan = plan_of(sales.lake_rows(sales.sale_rows(spark, sf001)))
    assert "Window" not in plan
    assert "partial_max(extracted_at" in plan


def test_repeated_rows_are_found_by_their_hashes(spark):
    """Made-up rows; nulls are equal, and a null isn't an empty text."""
    df = spark.createDataFrame([("a", None), ("a", None), ("a", ""), (None, "a"), ("b", "x"), ("b", "x"), ("b", "x")], "x string, y string")
    found = sales.repeated_rows(df)
    assert sorted(map(tuple, found.collect())) == [("a", None, 2), ("b", "x", 3)]
    assert "BroadcastHashJoin" in plan_of(found) and "LeftSemi" in plan_of(found)
