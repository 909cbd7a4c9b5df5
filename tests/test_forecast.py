"""The forecast beats the eight-week weekday baseline on held-out days (sf0.01)."""

from __future__ import annotations

from pyspark.sql import functions as F

from quayside.plans.forecast import forecast_days


def test_forecast_beats_baseline(spark, sf001):
    forecast, scored = forecast_days(spark, sf001)
    assert forecast.count() == 61
    r = scored.agg(F.avg(F.abs(F.col("forecast") - F.col("y"))).alias("mae"),
                   F.avg(F.abs(F.col("baseline") - F.col("y"))).alias("base")).first()
    assert r.mae < r.base
