"""Cleaning rules on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quayside.functions.cleaning import (NULL_TOKENS, client_code, null_tokens,
                                         parse_day_first_date, parse_day_first_time,
                                         parse_decimal_comma)


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_day_first_times(spark):
    cases = {
        "01/02/2025 09:05": dt.datetime(2025, 2, 1, 9, 5),
        "1/2/2025 9:05": dt.datetime(2025, 2, 1, 9, 5),
        "29/02/2024 23:59": dt.datetime(2024, 2, 29, 23, 59),
        "31/02/2025 10:00": None,
        "01/02/2025 09:05:33": None,
        "01/02/2025 24:00": None,
        "01/02/2025 09:60": None,
        " 01/02/2025 09:05": None,
        "01/02/25 09:05": None,
        "2025-02-01 09:05": None,
        "": None,
        None: None,
    }
    df = one_col(spark, list(cases)).select("v", parse_day_first_time("v").alias("ts"))
    got = {r.v: r.ts for r in df.collect()}
    assert got == cases


def test_day_first_dates(spark):
    cases = {"07/12/2025": dt.date(2025, 12, 7), "7/1/2026": dt.date(2026, 1, 7),
             "30/02/2025": None, "07/12/2025 10:00": None, "": None}
    df = one_col(spark, list(cases)).select("v", parse_day_first_date("v").alias("d"))
    assert {r.v: r.d for r in df.collect()} == cases


def test_decimal_comma(spark):
    cases = {"1.234,56": Decimal("1234.56"), "48,20": Decimal("48.20"), "12": Decimal("12.00"),
             "-0,5": Decimal("-0.50"), "1234,5": Decimal("1234.50"),
             "1.234.567,89": Decimal("1234567.89"), "12.34": None, "1,234": None,
             "1.23,45": None, " 12,00": None, "N/A": None, "#N/A": None, "": None,
             "12,": None, ",5": None}
    df = one_col(spark, list(cases)).select("v", parse_decimal_comma("v").alias("a"))
    assert {r.v: r.a for r in df.collect()} == cases


def test_client_code(spark):
    cases = {"3727": "000003727", "000003727": "000003727", "1": "000000001",
             "0000000012": None, "12a": None, " 12": None, "N/A": None, "": None, None: None}
    df = one_col(spark, list(cases)).select("v", client_code("v").alias("c"))
    assert {r.v: r.c for r in df.collect()} == cases


def test_null_tokens_exact_and_idempotent(spark):
    values = list(NULL_TOKENS) + [" N/A", "-", "Null", "ok", None]
    df = one_col(spark, values)
    once = null_tokens(df)
    twice = null_tokens(once)
    got = [r.v for r in once.collect()]
    assert got == [None] * len(NULL_TOKENS) + [" N/A", "-", "Null", "ok", None]
    assert [r.v for r in twice.collect()] == got


def test_null_tokens_leave_other_types(spark):
    df = spark.createDataFrame([("NA", 1, dt.date(2025, 1, 1))], "a string, b int, c date")
    out = null_tokens(df).first()
    assert out.a is None and out.b == 1 and out.c == dt.date(2025, 1, 1)
    assert null_tokens(df).columns == df.columns


def test_tokens_parameter(spark):
    df = one_col(spark, ["-", "NA"])
    assert [r.v for r in null_tokens(df, tokens=["-"]).collect()] == [None, "NA"]
