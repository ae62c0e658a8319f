"""Writing results.

Tables are Parquet. A partitioned write replaces only the partitions present
in the data (dynamic overwrite), so recomputing a day replaces that day only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlab.sources import fs


def write_results(df: DataFrame, path: str, compression: str = "gzip",
                  mode: str = "overwrite") -> None:
    """Persist a result table as compressed Parquet files."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      compression: str = "gzip") -> None:
    """Write a table partitioned by the given columns, replacing only the
    partitions present in ``df``. Rows are not shuffled onto one task per
    partition value: each task writes its own files for the values it holds,
    so one large day never lands on a single task."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", compression)
       .partitionBy(*partition_by)
       .parquet(path))


def replace_days(df: DataFrame, path: str, day_column: str, days: Sequence[str]) -> None:
    """Write recomputed days (``yyyy-MM-dd``) of a table partitioned by day.

    The rows are computed once, into a hidden folder; only when all of them are
    there do their days take the place of the old ones. A write that fails or is
    stopped before leaves the table as it was.

    A day that no longer has rows loses those it had: its partition is
    overwritten with an empty file. Such a day is one whose files the write left
    alone, as every write gives its files new names. Other days stay."""
    folders = {day: f"{path}/{day_column}={day}" for day in days}
    files = lambda: {day: fs.file_marks(df.sparkSession, folder) for day, folder in folders.items()}
    before = files()
    write_partitioned(df, path, [day_column])
    after = files()
    for day, folder in folders.items():
        if before[day] and before[day] == after[day]:
            write_results(df.drop(day_column).limit(0), folder)
