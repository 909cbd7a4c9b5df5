"""Day-partitioned lakes: keep the latest extraction per key, split rows by day, publish them
as canonical CSV under ``date=YYYY-MM-DD/`` and merge later extractions into an existing lake.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from quayside.operators.writers import write_canonical
from quayside.sources.csv import CANONICAL, read_options
from quayside.workspace import cut_lineage

log = logging.getLogger(__name__)


class UnparsableDatesError(ValueError):
    """Raised in strict mode when a non-null date text does not parse."""


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the greatest ``order_col`` of their key; every row of
    the latest extraction survives, exact copies included.

    The greatest value per key is a partial aggregate (a hot key costs one partial row per
    task), joined back on key and value; adaptive execution splits a skewed join partition,
    which a window over the key could not do.  Keys compare null-safely.
    """
    latest = df.groupBy(*keys).agg(F.max(order_col).alias("__latest"))
    # The aggregate (one row per key) is the hash side of a shuffled join: its size grows with
    # the number of keys, so it is not broadcast, and a hot key is one build row.
    renamed = latest.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                            "__latest").hint("shuffle_hash")
    cond = [df[k].eqNullSafe(renamed[f"__k{i}"]) for i, k in enumerate(keys)]
    cond.append(df[order_col] == renamed["__latest"])
    return df.join(renamed, cond, "inner").select(df.columns)


def latest_row_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The one row with the greatest ``order_col`` within each key, as a partial aggregate
    (``max_by`` over the row), so a hot key never lands whole in one task."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order_col).alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(df.columns)


def few_sent(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df`` as the smaller side of a join: sent to every task unless it has more than ``most`` rows, so
    that the larger side stays where it is."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= most else df


def lake_schema(df_schema: StructType, date_col: str = "date") -> StructType:
    return StructType(list(df_schema.fields) + [StructField(date_col, DateType(), True)])


def write_day_lake(dated: DataFrame, path: str, text_col: str,
                   date_col: str = "date") -> dict[str, int]:
    """Publish the rows of ``dated`` that have a ``date_col`` as canonical CSV partitioned by
    day, replacing only the days they hold.

    Rows without a day are not written; in the same pass they are counted as ``undated``
    (null date text) or ``rejected`` (text that does not parse), and the counts are returned.
    """
    obs = Observation("day_split")
    text, day = F.col(text_col), F.col(date_col)
    observed = dated.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(text.isNull(), 1).otherwise(0)).alias("undated"),
        F.sum(F.when(text.isNotNull() & day.isNull(), 1).otherwise(0)).alias("rejected"))
    write_canonical(observed.where(day.isNotNull()), path, partition_by=[date_col])
    counts = {k: int(v or 0) for k, v in obs.get.items()}
    log.info("day split of %s: %s", path, counts)
    return counts


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``."""
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return file_system(spark, path).exists(_hadoop_path(spark, path))


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job has made in this very run."""
    file_system(spark, folder).delete(_hadoop_path(spark, folder), True)


def _names(spark: SparkSession, folder: str) -> list[str]:
    """The names of what lies in a folder, none if there is no such folder."""
    if not exists(spark, folder):
        return []
    return [status.getPath().getName() for status in file_system(spark, folder).listStatus(_hadoop_path(spark, folder))]


def _day_folders(spark: SparkSession, path: str, date_col: str) -> dict[str, str]:
    """The lake's day folders by ISO day; anything else in the lake is left out."""
    root, fs = _hadoop_path(spark, path), file_system(spark, path)
    if not fs.exists(root):
        return {}
    out = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        day = name.removeprefix(f"{date_col}=")
        if status.isDirectory() and day != name and re.fullmatch(r"\d{4}-\d{2}-\d{2}", day):
            out[day] = f"{path.rstrip('/')}/{name}"
    return out


def read_day_lake(spark: SparkSession, path: str, schema: StructType, date_col: str = "date",
                  date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Read a day-partitioned canonical lake; folders not named ``date=YYYY-MM-DD`` are ignored
    and only days inside ``[date_from, date_to]`` are read.  Without any the result is empty."""
    folders = [folder for day, folder in sorted(_day_folders(spark, path, date_col).items())
               if (date_from or "") <= day and (not date_to or day <= date_to)]
    if not folders:
        return spark.createDataFrame([], schema)
    df = (spark.read.options(**read_options(CANONICAL)).schema(schema)
          .option("basePath", path).csv(folders).where(F.col(date_col).isNotNull()))
    if date_from:
        df = df.where(F.col(date_col) >= F.lit(date_from).cast("date"))
    if date_to:
        df = df.where(F.col(date_col) <= F.lit(date_to).cast("date"))
    return df


def read_days(spark: SparkSession, path: str, schema: StructType, days: Sequence[str],
              date_col: str = "date") -> DataFrame:
    """The rows of some days, given as ISO text; days that the lake lacks add none."""
    folders = _day_folders(spark, path, date_col)
    found = [folders[day] for day in sorted(set(days)) if day in folders]
    if not found:
        return spark.createDataFrame([], schema)
    return (spark.read.options(**read_options(CANONICAL)).schema(schema)
            .option("basePath", path).csv(found))


def replace_days(spark: SparkSession, rows: DataFrame, lake_path: str, days: Sequence[date] = (),
                 date_col: str = "date", beside: dict[str, DataFrame] | None = None, together: bool = False) -> None:
    """Replace whole days of a lake by ``rows``: every day that ``rows`` or ``days`` name.

    A day left without rows keeps an empty file.  ``beside`` holds tables that change together with
    the lake; each replaces ``<lake>-<name>``.  Rows are dealt out by day once, before they are written
    to the copy; ``together`` says that they come by day already, as from the lake's own files.

    Nothing in the lake changes before all of it is written to ``<lake>-pending``.  A crash while the
    lake is being replaced leaves that copy, and the next replacement publishes it first, so no row is
    lost; a crash before leaves the lake as it was.
    """
    publish_pending(spark, lake_path, date_col)
    pending = f"{lake_path.rstrip('/')}-pending/{uuid.uuid4().hex}"
    (rows if together else rows.hint("rebalance", date_col)).write.parquet(f"{pending}/rows")
    for name, table in (beside or {}).items():
        table.write.parquet(f"{pending}/beside/{name}")
    for name in [*(f"days/{d.isoformat()}" for d in days), "complete"]:  # with the last one the copy is whole
        file_system(spark, pending).mkdirs(_hadoop_path(spark, f"{pending}/{name}"))
    _publish(spark, pending, lake_path, date_col)
    remove_own(spark, pending)


def publish_pending(spark: SparkSession, lake_path: str, date_col: str = "date") -> int:
    """Publish what a crashed ``replace_days`` has finished writing; returns how many copies."""
    root, n = f"{lake_path.rstrip('/')}-pending", 0
    for pending in [f"{root}/{name}" for name in _names(spark, root)]:
        if exists(spark, f"{pending}/complete") and not exists(spark, f"{pending}/published"):
            log.warning("%s was left unpublished by a crash; publishing it now", pending)
            _publish(spark, pending, lake_path, date_col)
            file_system(spark, root).mkdirs(_hadoop_path(spark, f"{pending}/published"))
            n += 1
    return n


def _publish(spark: SparkSession, pending: str, lake_path: str, date_col: str) -> None:
    rows = spark.read.parquet(f"{pending}/rows")
    write_canonical(rows, lake_path, partition_by=[date_col], together=True)
    if days := set(_names(spark, f"{pending}/days")):
        emptied = days - {r[0].isoformat() for r in rows.select(date_col).distinct().collect()}
        folders = _day_folders(spark, lake_path, date_col)
        for folder in [folders[day] for day in sorted(emptied) if day in folders]:
            write_canonical(rows.limit(0).drop(date_col), folder)
    for name in _names(spark, f"{pending}/beside"):
        spark.read.parquet(f"{pending}/beside/{name}").write.mode("overwrite").parquet(f"{lake_path.rstrip('/')}-{name}")


def merge_into_day_lake(spark: SparkSession, new_rows: DataFrame, lake_path: str,
                        schema: StructType, keys: Sequence[str], order_col: str,
                        date_col: str = "date", clear_left_days: bool = False,
                        keep_null_keys: bool = False) -> list[date]:
    """Load more rows into a day lake, each key from the latest extraction that holds it, rewriting
    only the days that the new rows have.

    ``new_rows`` hold each key from one extraction.  ``<lake>-keys`` beside the lake tells every key's
    latest extraction and days, keys without a day included, so earlier loads are never read again.
    Loading the same extraction twice gives the same lake, also after a crash (``replace_days``).

    A key that moved to another day leaves its old rows in a day that nothing else touches.
    ``clear_left_days`` rewrites exactly the days whose rows change, those included, which makes the
    lake equal to one load of all extractions at once.  Rows without a key supersede each other like
    those of any key, unless ``keep_null_keys`` keeps those of every extraction.  Returns the rewritten
    days.
    """
    publish_pending(spark, lake_path, date_col)
    names, known_path = schema.fieldNames(), f"{lake_path.rstrip('/')}-keys"
    apart = [F.when(F.col(keys[0]).isNull(), F.col(order_col)).alias("__apart")] if keep_null_keys else []
    key = F.struct(*keys, *apart)
    held = lambda df: df.groupBy(key.alias("__key")).agg(F.max(order_col).alias("latest"), F.collect_set(date_col).alias("days"))
    if exists(spark, known_path):
        known = spark.read.parquet(known_path)
    else:
        known = held(read_day_lake(spark, lake_path, schema, date_col))
    before = known.select("__key", F.col("latest").alias("__latest"), F.col("days").alias("__left"))
    changes = cut_lineage(held(new_rows).join(before, "__key", "left").withColumn(
        "wins", F.coalesce(F.col("latest") >= F.col("__latest"), F.lit(True))))
    winners = changes.where("wins").select("__key", "latest", "days")

    moved = F.when(F.col("wins"), F.concat("days", F.coalesce("__left", F.array()))) if clear_left_days else F.col("days")
    days = sorted(r[0] for r in changes.select(F.explode(moved)).distinct().collect())
    won = winners.select("__key")
    merged = (new_rows.where(F.col(date_col).isNotNull()).withColumn("__key", key)
              .join(won, "__key", "left_semi").select(names))
    there = read_days(spark, lake_path, schema, [d.isoformat() for d in days], date_col).withColumn("__key", key)
    kept = (there.join(won, "__key", "left_anti").join(before, "__key")
            .where(F.col(order_col) == F.col("__latest")))
    merged = kept.select(names).unionByName(merged)
    keys_now = known.join(won, "__key", "left_anti").unionByName(winners)
    replace_days(spark, merged, lake_path, days, date_col, {"keys": keys_now})
    return days
