"""Heavy hitters of a key column in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.small import hot_keys


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows, with exact counts.

    Spark's frequent-items sketch names at most 1 / min_share candidates and
    misses none; only those are counted. Columns: ``key`` and ``n``.
    """
    keyed = df.select(F.col(key).cast("string").alias("key")).where("key IS NOT NULL")
    counts = keyed.where(F.col("key").isin(hot_keys(keyed, "key", min_share))).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_share * keyed.count())
