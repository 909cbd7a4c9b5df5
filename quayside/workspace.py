"""Where jobs keep the folders they create: lakes, staging copies, stream checkpoints.

On a cluster the shared folder is the one the cluster names in ``spark.checkpoint.dir``; every
executor can read and write it, so a lost executor loses nothing.  Only a local session with
no such setting gets a fresh folder on this machine, and that folder is then registered as the
checkpoint directory so that ``DataFrame.checkpoint`` works too.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's work."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="quayside-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    log.warning("spark.checkpoint.dir unset in local mode; using %s", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so retries never recompute its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
