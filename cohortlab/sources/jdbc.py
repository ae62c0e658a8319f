"""Relational sources: the user and currency tables kept in a database.

Reads go through Spark's JDBC source; one partition per predicate, so a run
of days becomes one parallel query per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import iso_date
from cohortlab.sources.dates import day_list


def read_db_table(spark: SparkSession, url: str, table: str,
                  predicates: Sequence[str] | None = None,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """A database table as a DataFrame, column names lower-cased."""
    df = spark.read.jdbc(url, table, predicates=list(predicates) if predicates else None,
                         properties=properties or {})
    return df.toDF(*[c.lower() for c in df.columns])


def daily_predicates(day_column: str, first: str | dt.date, last: str | dt.date) -> list[str]:
    """One WHERE predicate per day of [first, last], for parallel JDBC reads."""
    return [f"{day_column} = '{d}'" for d in day_list(first, last)]


def scan_daily_table(df: DataFrame, first: str | dt.date, last: str | dt.date,
                     day_column: str = "datedt") -> DataFrame:
    """All columns of a day-keyed table for the days [first, last], compared as
    dates, plus ``event_date``."""
    start, end = day_list(first, last)[0], day_list(first, last)[-1]
    with_day = df.withColumn("event_date", iso_date(day_column))
    return with_day.where(F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
