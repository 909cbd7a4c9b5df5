"""Approximate and frequency summaries, computed with Spark's mergeable aggregates.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna (``percentile_approx``) are
partial aggregates: each task builds a small sketch of its rows and only the sketches are
shuffled, so a hot group costs no more network than a cold one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, keys: Sequence[str], value: str, alias: str,
                              rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct ``value`` per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(alias))


def quantiles_per_group(df: DataFrame, keys: Sequence[str], value: str,
                        probs: Mapping[str, float], accuracy: int = 10_000,
                        count_alias: str = "n") -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group.

    With ``accuracy`` A the rank of each estimate is within ``n / A`` of the exact rank.
    """
    names = list(probs)
    q = F.percentile_approx(value, [probs[n] for n in names], accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_alias), q.alias("__q"))
    return out.select(*keys, count_alias,
                      *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, support: float) -> DataFrame:
    """Keys holding more than ``support`` of all rows, with their row count and share.

    Counts are combined map-side before the shuffle, so the hottest key travels as one partial
    count per task.
    """
    total = df.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], f"{key} string, approx_rows bigint, share double")
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows"))
    return (counts.where(F.col("approx_rows") > F.lit(support * total))
            .select(key, "approx_rows",
                    (F.col("approx_rows") / F.lit(float(total))).alias("share")))
