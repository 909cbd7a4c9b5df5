"""Format conversions between CSV, Parquet and ORC, and the two CSV landing dialects.

Conversions that start from a CSV file take its path; those that start from a table take the
tables folder.  Every conversion reads its own output back, so what it returns is what the
destination holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quayside.functions.cleaning import null_tokens
from quayside.operators.writers import csv_text_columns, write_canonical, write_orc, write_plain
from quayside.plans.weather import FEED_COLUMNS
from quayside.sources.csv import (all_text_schema, apply_text_types, infer_text_types,
                                  read_canonical, read_csv_strings, read_plain)
from quayside.workspace import load_table, new_work_dir


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``weather_cities`` exactly as stored."""
    return load_table(spark, tables_dir, "weather_cities")


def parquet_to_csv_file(spark: SparkSession, df: DataFrame, dest: str) -> DataFrame:
    """Write ``df`` as comma CSV with a header (doubles shortest, booleans True/False, dates
    ISO, null empty) and read it back as text."""
    text = csv_text_columns(df)
    write_plain(text, dest)
    return read_plain(spark, dest, schema=all_text_schema(text.columns))


def parquet_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``weather_cities`` converted to comma CSV and read back as text."""
    return parquet_to_csv_file(spark, load_table(spark, tables_dir, "weather_cities"),
                               new_work_dir(spark, "cities-csv"))


def parquet_to_orc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``weather_days`` converted to ORC (names, order and types kept) and read back."""
    df = load_table(spark, tables_dir, "weather_days")
    dest = new_work_dir(spark, "weather-orc")
    write_orc(df, dest)
    return spark.read.orc(dest).select(df.columns)


def write_quoted_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text columns of ``sale_export`` written in the canonical dialect and read back."""
    sales = load_table(spark, tables_dir, "sale_export")
    text = sales.select([f.name for f in sales.schema.fields
                         if isinstance(f.dataType, StringType)])
    dest = new_work_dir(spark, "quoted")
    write_canonical(text, dest)
    return read_canonical(spark, dest, schema=all_text_schema(text.columns))


def write_plain_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed columns of ``weather_days`` landed as plain comma CSV and read back."""
    feed = load_table(spark, tables_dir, "weather_days").select(FEED_COLUMNS)
    dest = new_work_dir(spark, "plain")
    write_plain(feed, dest)
    return read_plain(spark, dest, schema=all_text_schema(FEED_COLUMNS))


def csv_to_orc(spark: SparkSession, csv_path: str, dest: str, sep: str = ",") -> DataFrame:
    """Convert CSV to ORC with every column as text, null tokens made null; read it back."""
    df = null_tokens(read_csv_strings(spark, csv_path, sep=sep))
    write_orc(df, dest)
    return spark.read.orc(dest).select(df.columns)


def csv_to_parquet(spark: SparkSession, csv_path: str, dest: str, sep: str = ",") -> DataFrame:
    """Convert CSV to Parquet with inferred column types; read it back."""
    raw = read_csv_strings(spark, csv_path, sep=sep)
    typed = apply_text_types(raw, infer_text_types(raw))
    typed.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest).select(raw.columns)


def inferred_types(spark: SparkSession, csv_path: str, sep: str = ",") -> DataFrame:
    """``(position, column_name, inferred_type)`` for every column of a CSV file."""
    raw = read_csv_strings(spark, csv_path, sep=sep)
    rows = [(i + 1, name, kind) for i, (name, kind) in enumerate(infer_text_types(raw))]
    schema = StructType([StructField("position", IntegerType()),
                         StructField("column_name", StringType()),
                         StructField("inferred_type", StringType())])
    return spark.createDataFrame(rows, schema)


def with_text_columns(df: DataFrame) -> DataFrame:
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])
