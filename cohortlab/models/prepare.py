"""Turning tables into model input: splits, batches, vectors, one-hot labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_hash(key: str | Column, seed: int) -> Column:
    """A uniform 32-bit hash of ``seed:key``: the first 8 hex digits of its MD5.

    Depends only on seed and key, never on partitioning, order or other rows.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def test_flag(key: str | Column, seed: int = 42, test_share: float = 0.3) -> Column:
    """True for keys in the test part: about ``test_share`` of all keys."""
    return (key_hash(key, seed) % 10000) < int(round(test_share * 10000))


def train_test_split(df: DataFrame, key: str, seed: int = 42,
                     test_share: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """Disjoint, unstratified split by a seeded hash of the key."""
    flag = test_flag(key, seed, test_share)
    return df.where(~flag), df.where(flag)


def assign_split(df: DataFrame, key: str, seed: int = 42, test_share: float = 0.3) -> DataFrame:
    """key, is_test for every row of ``df``."""
    return df.select(key, test_flag(key, seed, test_share).alias("is_test"))


def assign_batches(df: DataFrame, key: str, n_rows: int, batch_size: int = 100,
                   seed: int = 42) -> DataFrame:
    """Adds ``batch``: one of ceil(n_rows / batch_size) shuffled batches, from a
    seeded hash of the key, so batch sizes are about ``batch_size``."""
    n_batches = max(1, -(-n_rows // batch_size))
    return df.withColumn("batch", F.pmod(key_hash(key, seed + 1), F.lit(n_batches)).cast("int"))


def feature_vector(columns: Sequence[str]) -> Column:
    """The named columns as one array<double>, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def one_hot(label: str | Column, k: int = 10) -> Column:
    """Length-k indicator of a class index; null when the label is null or
    outside 0..k-1."""
    label = F.col(label) if isinstance(label, str) else label
    valid = label.isNotNull() & (label >= 0) & (label < k)
    vec = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: (i == label).cast("int"))
    return F.when(valid, vec)


def valid_vector(col: str | Column, dim: int) -> Column:
    """True when the array has exactly ``dim`` elements and none is null."""
    col = F.col(col) if isinstance(col, str) else col
    return (col.isNotNull() & (F.size(col) == dim)
            & ~F.exists(col, lambda x: x.isNull()))
