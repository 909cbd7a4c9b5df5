"""SQL models: an ordered list of named SELECT statements, each materialised as a view or a
table that later models can read by name.

Spark SQL parses, plans and optimises every model; a ``table`` model is written as Parquet
under the given root and registered as a view over the written files, which also cuts the
lineage that later models would otherwise recompute.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Model:
    name: str
    kind: str  # "view" or "table"
    sql: str


def materialize(spark: SparkSession, models: Sequence[Model], root: str) -> DataFrame:
    """Build ``models`` in order; returns ``(model, kind, position, n_rows)`` where ``n_rows``
    is counted for tables (null for views)."""
    built = []
    for pos, m in enumerate(models, start=1):
        df = spark.sql(m.sql)
        if m.kind == "view":
            df.createOrReplaceTempView(m.name)
            built.append((m.name, m.kind, pos, None))
        elif m.kind == "table":
            path = f"{root.rstrip('/')}/{m.name}"
            df.write.mode("overwrite").parquet(path)
            spark.read.parquet(path).createOrReplaceTempView(m.name)
            built.append((m.name, m.kind, pos, path))
        else:
            raise ValueError(f"model {m.name}: unknown kind {m.kind!r}")
    parts = []
    for name, kind, pos, path in built:
        n = (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")) if path
             else spark.range(1).select(F.lit(None).cast("long").alias("n_rows")))
        parts.append(n.select(F.lit(name).alias("model"), F.lit(kind).alias("kind"),
                              F.lit(pos).alias("position"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
