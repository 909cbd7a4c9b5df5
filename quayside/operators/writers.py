"""Sinks: the CSV dialects, format conversions and partitioned publishing.

Every partitioned write uses dynamic partition overwrite, so a run replaces exactly the
partitions it holds rows for and leaves the others, files included.  Partitioned writes go
through a ``rebalance`` on the partition columns: adaptive execution then splits a hot
partition value over several tasks instead of sending it to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, StringType

from quayside.sources.csv import CANONICAL, PLAIN


#: Rows per file, so that no file is long to read: one with line breaks in its fields can't be split.
ROWS_PER_FILE = 500_000


def _writer(df: DataFrame, partition_by: Sequence[str] | None, mode: str, together: bool = False):
    if partition_by and not together:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    return w


def write_canonical(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                    mode: str = "overwrite", max_records_per_file: int | None = None,
                    together: bool = False) -> None:
    """Write ``df`` pipe-separated with every field quoted, header row, UTF-8, no index.

    Values are written exactly (spaces, case, separators and embedded CR/LF kept); null is an
    empty quoted field.  ``together`` says that the rows of a partition lie in few tasks already, so
    they need not be dealt out again.
    """
    (_writer(df, partition_by, mode, together).options(**CANONICAL)
     .option("maxRecordsPerFile", str(max_records_per_file or ROWS_PER_FILE)).csv(path))


def write_plain(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write comma CSV with a header, quoting only fields that hold a comma, quote, CR or LF;
    null is an empty field."""
    _writer(df, partition_by, mode).options(**PLAIN).option("quoteAll", "false").option("emptyValue", "").csv(path)


def shortest_double_text(c) -> F.Column:
    """A double as the shortest text that reads back to the same double (``-23.55``)."""
    return F.when(c.isNotNull(), F.regexp_replace(c.cast("string"), r"\.0$", ""))


def csv_text_columns(df: DataFrame) -> DataFrame:
    """Render typed columns as the text a CSV export carries: doubles in their shortest form,
    booleans as True/False, dates as YYYY-MM-DD; text stays as is."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, DoubleType):
            c = _double_text(c)
        elif isinstance(f.dataType, BooleanType):
            c = F.when(c, "True").when(~c, "False")
        elif isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif not isinstance(f.dataType, StringType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(cols)


def _double_text(c) -> F.Column:
    # Spark prints doubles in Java's shortest round-trip form (-23.55, 1.0E10); integral values
    # gain ".0", which a CSV export does not carry.
    text = c.cast("string")
    return F.when(c.isNotNull(), F.regexp_replace(text, r"\.0$", ""))


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                  mode: str = "overwrite") -> None:
    _writer(df, partition_by, mode).parquet(path)


def write_orc(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
              mode: str = "overwrite") -> None:
    _writer(df, partition_by, mode).orc(path)
