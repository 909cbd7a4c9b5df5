"""CSV dialects and readers.

Two dialects matter:

* the canonical one every published file uses: ``|`` separator, every field in double quotes,
  a doubled quote for a quote, header row, UTF-8;
* the plain one of landed feed rows: ``,`` separator, header row, quotes only where needed.

Both keep leading and trailing spaces and read embedded CR/LF (``multiLine``).  Spark's reader
defaults differ on quotes and spaces, so every option is stated here.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from quayside.functions.cleaning import NULL_TOKENS, null_tokens

log = logging.getLogger(__name__)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

CANONICAL = {**_COMMON, "sep": "|", "quoteAll": "true"}
PLAIN = {**_COMMON, "sep": ","}


def read_options(dialect: dict, multiline: bool = True) -> dict:
    opts = {k: v for k, v in dialect.items() if k != "quoteAll"}
    opts["multiLine"] = "true" if multiline else "false"
    opts["mode"] = "PERMISSIVE"
    opts["inferSchema"] = "false"
    return opts


def export_schema(names: Sequence[str]) -> StructType:
    """The columns of an export table: where and when a row was extracted, then text."""
    return StructType([StructField("source_file", StringType()), StructField("extracted_at", TimestampNTZType())]
                      + [StructField(n, StringType()) for n in names])


def all_text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def read_csv_strings(spark: SparkSession, paths: str | Sequence[str], sep: str = ";",
                     schema: StructType | None = None, multiline: bool = True) -> DataFrame:
    """Read headed, quoted CSV with every column as text (leading zeros and spaces kept).

    Empty fields read as null; no other value does.  With ``schema`` the columns are bound by
    position to the given names, which must match the header.
    """
    opts = read_options({**_COMMON, "sep": sep}, multiline)
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def read_canonical(spark: SparkSession, path: str | Sequence[str],
                   schema: StructType | None = None) -> DataFrame:
    """Read files written in the canonical dialect."""
    reader = spark.read.options(**read_options(CANONICAL))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(list(path) if not isinstance(path, str) else path)


def read_plain(spark: SparkSession, path: str | Sequence[str],
               schema: StructType | None = None) -> DataFrame:
    """Read comma CSV with a header and minimal quoting, every column as text unless
    ``schema`` says otherwise."""
    reader = spark.read.options(**read_options(PLAIN))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(list(path) if not isinstance(path, str) else path)


_INTEGER = r"^[+-]?\d+\z"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_BOOLEAN = r"^(?i)(true|false)\z"


def infer_text_types(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> list[tuple[str, str]]:
    """Decide a type for every text column from all its values, in one aggregation.

    After null tokens become null, a column is ``bigint`` if every value is an optionally signed
    integer that fits 64 bits, else ``double`` if every value is a decimal number, else
    ``boolean`` if every value is True or False in any case, else ``string``.  An all-null
    column is ``string``.  Dates and times never match a number, so they stay text.
    """
    clean = null_tokens(df, tokens)
    aggs = []
    for i, name in enumerate(clean.columns):
        c = F.col(f"`{name}`")
        present = c.isNotNull()
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.sum(F.when(present & ~(c.rlike(_INTEGER) & c.try_cast("bigint").isNotNull()),
                         1).otherwise(0)).alias(f"i{i}"),
            F.sum(F.when(present & ~c.rlike(_DECIMAL), 1).otherwise(0)).alias(f"d{i}"),
            F.sum(F.when(present & ~c.rlike(_BOOLEAN), 1).otherwise(0)).alias(f"b{i}"),
        ]
    row = clean.agg(*aggs).first()
    out = []
    for i, name in enumerate(clean.columns):
        if row[f"n{i}"] == 0:
            kind = "string"
        elif row[f"i{i}"] == 0:
            kind = "bigint"
        elif row[f"d{i}"] == 0:
            kind = "double"
        elif row[f"b{i}"] == 0:
            kind = "boolean"
        else:
            kind = "string"
        out.append((name, kind))
    return out


_SPARK_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType(),
                "string": StringType()}


def apply_text_types(df: DataFrame, types: Sequence[tuple[str, str]],
                     tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Convert text columns to the inferred types exactly (decimal text to the nearest double)."""
    clean = null_tokens(df, tokens)
    cols = []
    for name, kind in types:
        c = F.col(f"`{name}`")
        if kind == "boolean":
            c = F.lower(c) == F.lit("true")
        elif kind != "string":
            c = c.cast(_SPARK_TYPES[kind])
        cols.append(c.alias(name))
    return clean.select(cols)


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], sep: str = ",",
                      tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Read CSV inferring bigint, double and boolean columns while dates and times stay text."""
    raw = read_csv_strings(spark, paths, sep=sep)
    return apply_text_types(raw, infer_text_types(raw, tokens), tokens)


def read_optional(spark: SparkSession, paths: Sequence[str], schema: StructType,
                  fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read every present input; an absent path or a pattern matching nothing is logged and
    adds no rows.  With no input present the result is empty with ``schema``."""
    parts = []
    for path in paths:
        try:
            part = spark.read.format(fmt).options(**(options or {})).load(path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) \
                    or "UNABLE_TO_INFER_SCHEMA" in str(err):
                log.warning("input %s is absent; skipped", path)
                continue
            raise
        parts.append(part.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                                  if f.name in part.columns else
                                  F.lit(None).cast(f.dataType).alias(f.name)
                                  for f in schema.fields]))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
