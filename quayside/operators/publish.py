"""Publishing to fixed destinations: keyed weekly ORC, table exports, file copies and
compaction of a day lake.
"""

from __future__ import annotations

import logging
import re
import sys
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, LongType, StringType, StructField, StructType)

from quayside.operators.lake import file_system, remove_own
from quayside.sources.csv import CANONICAL, read_options

log = logging.getLogger(__name__)

# Tasks run the Python functions of this module; ship their code with them so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def publish_key_week_orc(df: DataFrame, path: str, key: str = "city",
                         week: str = "semana") -> None:
    """Write every column as text to ORC under ``<key>=<k>/<week>=<Monday>/``; the partition
    values live in the folder names, and a re-published week replaces only its own folder."""
    text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    _write_small_partitions(text, path, [key, week], _orc_bytes, "part-0.orc")


def write_small_csv(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write text and numbers as plain CSV, one file for each of very many partitions of a few rows."""
    names = [c for c in df.columns if c not in partition_by]
    line = F.to_csv(F.struct(*names), {"quote": '"', "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
                                       "ignoreTrailingWhiteSpace": "false"})
    header = ",".join(names)
    _write_small_partitions(df.select(*partition_by, line.alias("line")), path, partition_by,
                            lambda table: "\n".join([header, *table["line"].to_pylist(), ""]).encode(), "part-0.csv")


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt out by ``columns`` to as many tasks as a shuffle has, however few bytes it is: for work
    whose cost lies in its files or requests."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def _orc_bytes(table) -> bytes:
    import pyarrow as pa
    from pyarrow import orc
    out = pa.BufferOutputStream()
    orc.write_table(table, out, compression="uncompressed")  # a few KB, which packing takes twice as long for
    return out.getvalue().to_pybytes()


def _partition_folder(names: Sequence[str], values: Sequence[str | None]) -> str:
    """The folder of a partition as Spark names and reads it."""
    escaped = lambda v: re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", v)
    return "/".join(f"{n}={escaped(v) if v else '__HIVE_DEFAULT_PARTITION__'}" for n, v in zip(names, values))


def _write_small_partitions(df: DataFrame, path: str, partition_by: Sequence[str], encoded: Callable, name: str) -> None:
    """Write each partition's rows as the one file ``name`` in its folder, replacing the earlier one.

    Spark's own writers take many milliseconds for a folder, part of them on the driver, which is most of
    the time where a folder has a few rows.  Here tasks write whole files side by side.  After a failure
    some partitions may be the new ones and others the old, each whole.
    """
    spark, names = df.sparkSession, list(partition_by)
    default = default_file_system(spark)
    file_system(spark, path).mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))

    def write(key, table):
        import pyarrow as pa
        import pyarrow.fs as pafs
        folder = f"{path.rstrip('/')}/{_partition_folder(names, [k.as_py() for k in key])}"
        content = encoded(table.drop_columns(names))
        write_bytes(f"{folder}/_{name}", content, default)  # hidden from readers until it is whole
        fs, inner = _opened(folder, default)
        others = [f.base_name for f in fs.get_file_info(pafs.FileSelector(inner)) if f.base_name not in (name, f"_{name}")]
        if others:
            raise FileExistsError(f"{folder} holds files of another writer: {others[:3]}")
        fs.move(f"{inner}/_{name}", f"{inner}/{name}")
        return pa.table({"destination": [f"{folder}/{name}"], "n_bytes": [len(content)]})

    run_copies(spread(df, *names).groupBy(*names).applyInArrow(write, _WRITTEN))


def read_key_week_orc(spark: SparkSession, path: str, week: str = "semana", key: str = "city",
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Read the keyed weekly ORC table as text, the week folder as a date.

    Keys stay as they are even where all look like numbers.  With ``columns`` a table without any week
    is read too, as an empty one.
    """
    names = [*columns, key, week] if columns else spark.read.orc(path).columns
    df = spark.read.schema(", ".join(f"`{c}` string" for c in names)).orc(path)
    return df.withColumn(week, F.col(week).cast("date"))


def export_table_parquet(spark: SparkSession, table: str, root: str) -> str:
    """Write the whole catalog table ``table`` as Parquet to ``<root>/<table>``, replacing an
    earlier export; returns the destination."""
    dest = f"{root.rstrip('/')}/{table.split('.')[-1]}"
    spark.table(table).write.mode("overwrite").parquet(dest)
    return dest


_WRITTEN = StructType([StructField("destination", StringType()),
                       StructField("n_bytes", LongType())])


def default_file_system(spark: SparkSession) -> str:
    """The address of the file system that paths without a scheme belong to."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(conf).toString()


def arrow_address(path: str, default: str) -> str:
    """``path`` as the Arrow file systems name it: always with a scheme, ``s3`` for its variants,
    and ``file:///`` for every spelling of a local path."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return arrow_address(default.rstrip("/") + path, "") if default else path
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    return f"file:///{rest.lstrip('/')}" if scheme == "file" else path


def _opened(path: str, default: str):
    """The Arrow file system of ``path`` and its name there."""
    import pyarrow.fs as pafs
    # Arrow decodes the address again, so names with spaces, accents or percent signs stay theirs.
    return pafs.FileSystem.from_uri(quote(arrow_address(path, default), safe="/:@=+,;!$&'()*"))


def write_bytes(path: str, content: bytes, default: str) -> None:
    """Write a file from within a task, its folders included."""
    fs, inner = _opened(path, default)
    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(inner) as out:
        out.write(content)


def move_files(df: DataFrame) -> None:
    """Move each row's ``source`` file to ``destination`` on the same file system, inside tasks.

    A file that a retried task or an earlier run has moved already is passed over.
    """
    default = default_file_system(df.sparkSession)

    def move(batches):
        import pyarrow.fs as pafs
        for pdf in batches:
            for source, destination in zip(pdf["source"], pdf["destination"]):
                (fs, old), (_, new) = _opened(source, default), _opened(destination, default)
                if fs.get_file_info(old).type == pafs.FileType.File:
                    fs.create_dir(new.rsplit("/", 1)[0], recursive=True)
                    fs.move(old, new)
            yield pdf[["destination"]]

    run_copies(df.select("source", "destination").mapInPandas(move, "destination string"))


def _blob_writer(default: str):
    def write(batches):
        import pandas as pd
        for pdf in batches:
            for dest, content in zip(pdf["destination"], pdf["content"]):
                write_bytes(dest, bytes(content), default)
            yield pd.DataFrame({"destination": pdf["destination"], "n_bytes": pdf["content"].map(len)})
    return write


def write_files(df: DataFrame, destination: str = "destination",
                content: str = "content") -> DataFrame:
    """Write each row's ``content`` bytes to the file named by ``destination``.

    The copies run inside tasks, in parallel, through the Arrow file-system layer (HDFS, object
    stores, local paths); a path without a scheme belongs to Spark's default file system.  Writing a fixed name is idempotent, so a retried task
    only rewrites the same bytes.  Returns ``(destination, n_bytes)`` once evaluated.
    """
    pairs = df.select(F.col(destination).alias("destination"),
                      F.col(content).cast(BinaryType()).alias("content"))
    return pairs.mapInPandas(_blob_writer(default_file_system(df.sparkSession)), _WRITTEN)


def run_copies(copies: DataFrame) -> None:
    """Carry out the copies of ``write_files`` without bringing a row per file to the driver."""
    copies.write.format("noop").mode("overwrite").save()


def in_files(lake_df: DataFrame, max_rows: int, date_col: str) -> DataFrame:
    """``lake_df`` dealt to tasks so that each day fills its files with ``max_rows`` rows.

    A day with more rows is parted: rows are ranked within hash groups of the day, and the sizes of
    the groups before them turn that into a rank within the day, so no task sees the whole day.
    Every part but a day's last has exactly ``max_rows`` rows, so parts that meet in one task still
    give the right number of files.
    """
    columns, days = lake_df.columns, lake_df.groupBy(date_col).agg(F.count("*").alias("__rows"))
    large = [r[0] for r in days.where(F.col("__rows") > max_rows).select(date_col).collect()]
    if not large:
        return lake_df.repartition(date_col)
    is_large = F.coalesce(F.col(date_col).isin(large), F.lit(False))
    row = F.xxhash64(*(F.col(f"`{c}`") for c in columns))
    grouped = lake_df.where(is_large).withColumn("__row", row).withColumn("__group", F.pmod("__row", F.lit(1024)))
    before = (grouped.groupBy(date_col, "__group").agg(F.count("*").alias("__n"))
              .withColumn("__before", F.sum("__n").over(Window.partitionBy(date_col).orderBy("__group")) - F.col("__n")))
    own = F.row_number().over(Window.partitionBy(date_col, "__group").orderBy("__row")) - 1
    parted = (grouped.withColumn("__own", own).join(before, [date_col, "__group"])
              .withColumn("__part", F.floor((F.col("__own") + F.col("__before")) / max_rows)))
    rest = lake_df.where(~is_large).withColumn("__part", F.lit(0).cast("long"))
    return (parted.select(*columns, "__part").unionByName(rest)
            .repartition(date_col, "__part").select(columns))


def compact_day_lake(spark: SparkSession, lake_df: DataFrame, lake_path: str,
                     staging_path: str, max_rows: int = 1_000_000,
                     date_col: str = "date") -> None:
    """Rewrite every day partition into ``ceil(n_rows / max_rows)`` files.

    Rows are first written compacted to a folder of their own in ``staging_path``; the lake's days are
    then replaced from those finished files by dynamic partition overwrite, so a reader sees either the
    old day or the new one, never a partial day.  The copy is compressed, and goes in the end.
    """
    staged_path = f"{staging_path.rstrip('/')}/{uuid.uuid4().hex}"

    def write(df: DataFrame, path: str, compression: str) -> None:
        (df.write.mode("overwrite").partitionBy(date_col).option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", str(max_rows)).option("compression", compression).options(**CANONICAL).csv(path))

    write(in_files(lake_df, max_rows, date_col), staged_path, "gzip")
    # Spark reads such a file whole, and all but a day's last are full, so files that meet in one task
    # are written as as many again.
    write(spark.read.options(**read_options(CANONICAL)).schema(lake_df.schema).csv(staged_path), lake_path, "none")
    remove_own(spark, staged_path)
