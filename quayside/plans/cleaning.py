"""Jobs that show the cleaning rules on the sales export: null tokens, day-first times,
calendar days and decimal-comma amounts.  Each works on distinct values, which a partial
aggregation reduces before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.cleaning import (iso_day_text, null_if_token, null_tokens as to_nulls,
                                         parse_day_first_time, parse_decimal_comma)
from quayside.workspace import load_table


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sale_export`` with every text value that is exactly a null token replaced by null."""
    return to_nulls(load_table(spark, tables_dir, "sale_export"))


def parse_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct present ``Dataehora`` with its parsed timestamp and whether it parsed."""
    values = (load_table(spark, tables_dir, "sale_export")
              .select(null_if_token("Dataehora").alias("Dataehora"))
              .where(F.col("Dataehora").isNotNull()).distinct())
    ts = parse_day_first_time("Dataehora")
    return values.select("Dataehora", ts.alias("ts"), ts.isNotNull().alias("ok"))


def to_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct parsable ``Dataehora`` with its calendar day, as a date and as ISO text."""
    values = load_table(spark, tables_dir, "sale_export").select("Dataehora").distinct()
    day = F.to_date(parse_day_first_time("Dataehora"))
    return (values.select("Dataehora", day.alias("day")).where(F.col("day").isNotNull())
            .withColumn("day_text", iso_day_text("day")))


def parse_decimal_comma_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct non-null ``Liquido`` read as an exact amount, with whether it was valid."""
    values = (load_table(spark, tables_dir, "sale_export").select("Liquido")
              .where(F.col("Liquido").isNotNull()).distinct())
    amount = parse_decimal_comma("Liquido")
    return values.select("Liquido", amount.alias("amount"), amount.isNotNull().alias("ok"))
