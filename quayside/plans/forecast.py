"""Daily net-sales forecast from calendar and local weather.

Daily sales follow the weekday strongly, grow steadily, and move with the month; weather adds
little.  The model (Spark MLlib linear regression) therefore takes one-hot weekday and month,
a time trend with its own slope per weekday, and the day's temperature and rainfall.  It is
fitted on the training days only; forecast days use nothing but their calendar and weather.
The eight-week same-weekday mean is returned beside it as the baseline to beat.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.sales import lake_rows, sale_rows
from quayside.plans.weather import daily_sales, latest_day_values, weather_rows


def daily_frame(spark: SparkSession, tables_dir: str, city: str, first: str, last: str) -> DataFrame:
    """One row per calendar day in ``[first, last]`` with net sales (0 without sales) and the
    day's weather in ``city``."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"),
                                                      F.lit(last).cast("date"))).alias("date"))
    sales = daily_sales(lake_rows(sale_rows(spark, tables_dir))).select("date", "net_total")
    wx = (latest_day_values(weather_rows(spark, tables_dir).where(F.col("city") == city))
          .select(F.col("day").alias("date"), "temp", "precip"))
    return (days.join(sales, "date", "left").join(wx, "date", "left")
            .select("date", F.coalesce(F.col("net_total").cast("double"), F.lit(0.0)).alias("y"),
                    "temp", "precip"))


def with_features(df: DataFrame, origin: str) -> DataFrame:
    """Calendar and weather features; missing weather takes a neutral value."""
    return df.select(
        "date", "y", (F.dayofweek("date") - 1).alias("dow"), (F.month("date") - 1).alias("mon"),
        (F.datediff("date", F.lit(origin).cast("date")) / 365.0).alias("t"),
        F.coalesce("temp", F.lit(22.0)).alias("temp"),
        F.coalesce("precip", F.lit(0.0)).alias("precip"))


def model_pipeline(reg: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        OneHotEncoder(inputCols=["dow", "mon"], outputCols=["dow_v", "mon_v"], dropLast=False),
        Interaction(inputCols=["dow_v", "t"], outputCol="dow_t"),
        VectorAssembler(inputCols=["dow_v", "mon_v", "dow_t", "t", "temp", "precip"],
                        outputCol="features"),
        LinearRegression(labelCol="y", regParam=reg, elasticNetParam=0.0)])


def forecast_days(spark: SparkSession, tables_dir: str, city: str = "Assis",
                  train_from: str = "2025-02-01", train_to: str = "2026-10-31",
                  to: str = "2026-12-31") -> tuple[DataFrame, DataFrame]:
    """``(forecast, scored)``: the forecast per day after ``train_to``, and the same days with
    the actual target and the baseline (mean of the same weekday over the last eight training
    weeks) for checking."""
    frame = with_features(daily_frame(spark, tables_dir, city, train_from, to), train_from)
    train = frame.where(F.col("date") <= train_to)
    model = model_pipeline().fit(train)
    last_weeks = train.where(F.col("date") > F.date_sub(F.lit(train_to).cast("date"), 56))
    level = last_weeks.groupBy(F.col("dow").alias("__dow")).agg(F.avg("y").alias("baseline"))
    future = frame.where(F.col("date") > train_to)
    scored = (model.transform(future).join(level, F.col("dow") == F.col("__dow"), "left")
              .select("date", "y", "baseline", F.col("prediction").alias("forecast")))
    return scored.select("date", "forecast"), scored


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily net sales in Assis for 2026-11-01 to 2026-12-31 from earlier days."""
    return forecast_days(spark, tables_dir)[0]
