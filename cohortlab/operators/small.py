"""The event catalog's codes, and joins of many rows with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_codes(codes: DataFrame) -> DataFrame:
    """The distinct (logid, logdetailid) pairs of an event catalog."""
    return codes.select("logid", "logdetailid").dropDuplicates(["logid", "logdetailid"])


#: Rows of one key that a task of a join may get. Keys with more are dealt over
#: several tasks; there is at most one such key for every so many rows.
ROWS_PER_PART = 1_000_000


def hot_keys(df: DataFrame, key: str, support: float) -> list:
    """Keys that may hold at least ``support`` of the rows, from Spark's
    frequent-items sketch: one pass over the key column, at most 1 / support
    keys returned (false positives possible, no misses)."""
    row = df.select(key).where(F.col(key).isNotNull()).stat.freqItems([key], support).first()
    return [k for k in (row[0] if row else []) if k is not None]


def join_many_to_one(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                     rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Join many ``big`` rows per key with at most one ``small`` row per key;
    the result is that of the plain join.

    Each key is dealt over as many parts as its rows need, and its small row is
    repeated once per part. The keys with more than one part come from a
    grouping that combines map-side; being few for the rows there are, they are
    broadcast. A row's part is a hash of the whole row, so it stays the same
    when a task is recomputed. Nothing runs before the result is asked for."""
    dealt = (big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > rows_per_part)
                .select(key, F.ceil(F.col("_rows") / rows_per_part).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    big_parts = (big.join(F.broadcast(dealt), key, "left")
                    .withColumn("_part", F.pmod(F.xxhash64(*big.columns), parts)).drop("_parts"))
    small_parts = (small.join(F.broadcast(dealt), key, "left")
                        .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts"))
    return big_parts.join(small_parts, [key, "_part"], how).drop("_part")
