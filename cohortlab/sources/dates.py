"""Date ranges as DataFrames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_spine(spark: SparkSession, anchor: str | dt.date, lo: int, hi: int) -> DataFrame:
    """One row per day at offsets [lo, hi) from ``anchor``.

    Columns: ``day`` (date), ``day_compact`` ('yyyyMMdd') and ``day_iso``
    ('yyyy-MM-dd'). Empty when ``hi <= lo``; offsets may be negative.
    """
    anchor = as_date(anchor)
    days = (spark.range(lo, max(lo, hi), numPartitions=1)
            .select(F.date_add(F.lit(anchor), F.col("id").cast("int")).alias("day")))
    return days.select(
        "day",
        F.date_format("day", "yyyyMMdd").alias("day_compact"),
        F.date_format("day", "yyyy-MM-dd").alias("day_iso"),
    )


def day_list(first: str | dt.date, last: str | dt.date) -> list[str]:
    """ISO days from ``first`` to ``last`` inclusive (driver-side, bounded by
    the number of days in the range)."""
    first, last = as_date(first), as_date(last)
    n = (last - first).days + 1
    return [(first + dt.timedelta(days=i)).isoformat() for i in range(max(n, 0))]


def hour_spine(spark: SparkSession, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Every folder hour (dt 'yyyy-MM-dd', hh '00'..'23') of the day range."""
    first, last = as_date(first), as_date(last)
    n_hours = max(((last - first).days + 1) * 24, 0)
    return (spark.range(0, n_hours, numPartitions=1)
            .select(
                F.date_format(F.date_add(F.lit(first), (F.col("id") / 24).cast("int")),
                              "yyyy-MM-dd").alias("dt"),
                F.lpad((F.col("id") % 24).cast("string"), 2, "0").alias("hh")))
