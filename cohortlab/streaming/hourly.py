"""Continuously maintained tables over hourly log folders as they arrive.

Each job reads the folder tree as a file stream. A micro-batch is summed up by
event day, and its sums are written to a folder of their own for that day and
batch. Then the days that it touched, and no others, are computed anew from the
sums of all batches and replaced in the result. Nothing is kept in streaming
state, so rows may arrive however late. Progress is kept in the query's
checkpoint; a batch that runs again after a stop replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.catalog import FEATURE_NAMES
from cohortlab.functions.schemas import GAME_LOG_SCHEMA
from cohortlab.operators import events as ev
from cohortlab.operators.features import user_day_features
from cohortlab.sources import fs
from cohortlab.sources.sinks import write_partitioned

DAY = "event_date"


def log_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The hive-layout folder tree (``dt=.../hh=...``) as a file stream,
    oldest files first."""
    return (spark.readStream.schema(GAME_LOG_SCHEMA)
                 .option("maxFilesPerTrigger", max_files_per_trigger)
                 .option("latestFirst", "false")
                 .parquet(root))


def maintain_days(spark: SparkSession, source_root: str, state_dir: str, max_files_per_trigger: int,
                  sum_up: Callable[[DataFrame], DataFrame],
                  merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring a table of event days up to date with all files that have arrived.

    ``sum_up`` turns log rows into sums and ``merge`` turns the sums of several
    batches into result rows; both keep ``event_date``. Running again with the
    same ``state_dir`` goes on with the files that arrived since. Without any
    rows the table is empty."""
    base = state_dir.rstrip("/")
    sums, table = f"{base}/sums", f"{base}/days"
    summed = sum_up(spark.createDataFrame([], GAME_LOG_SCHEMA))

    def update(batch: DataFrame, batch_id: int) -> None:
        write_partitioned(sum_up(batch).withColumn("batch", F.lit(batch_id)), sums, [DAY, "batch"])
        days = [name for name, _ in fs.list_children(spark, sums)
                if fs.exists(spark, f"{sums}/{name}/batch={batch_id}")]
        if days:
            touched = spark.read.schema(summed.schema).option("basePath", sums).parquet(
                *(f"{sums}/{name}" for name in days))
            write_partitioned(merge(touched), table, [DAY])

    query = (log_stream(spark, source_root, max_files_per_trigger).writeStream
             .option("checkpointLocation", f"{base}/checkpoint")
             .foreachBatch(update).trigger(availableNow=True).start())
    query.awaitTermination()
    result = merge(summed)
    return spark.read.schema(result.schema).parquet(table) if fs.exists(spark, table) else result


def maintain_user_day_features(spark: SparkSession, source_root: str, state_dir: str,
                               max_files_per_trigger: int = 100) -> DataFrame:
    """The per-account daily feature table."""
    days = maintain_days(
        spark, source_root, state_dir, max_files_per_trigger, user_day_features,
        lambda sums: sums.groupBy(DAY, "user_id").agg(*[F.sum(name).alias(name) for name in FEATURE_NAMES]))
    return days.select(DAY, "user_id", *FEATURE_NAMES)


def maintain_hourly_event_counts(spark: SparkSession, source_root: str, state_dir: str,
                                 max_files_per_trigger: int = 100) -> DataFrame:
    """Rows and distinct accounts per event hour and code."""
    days = maintain_days(
        spark, source_root, state_dir, max_files_per_trigger,
        lambda log: ev.hourly_user_counts(log).withColumn(DAY, F.to_date("hour")),
        lambda sums: sums.groupBy(DAY, "hour", "code").agg(
            F.sum("n").alias("n"), F.countDistinct("user_id").alias("users")))
    return days.select("hour", "code", "n", "users")


def maintain_registrations(spark: SparkSession, source_root: str, state_dir: str,
                           max_files_per_trigger: int = 100) -> DataFrame:
    """Each account's earliest registration and how many it has."""
    merge = [F.min("reg_ts").alias("reg_ts"), F.sum("n_registrations").alias("n_registrations")]
    days = maintain_days(
        spark, source_root, state_dir, max_files_per_trigger,
        lambda log: ev.registrations(log).withColumnRenamed("reg_date", DAY),
        lambda sums: sums.groupBy(DAY, "user_id").agg(*merge))
    return days.groupBy("user_id").agg(*merge).select(
        "user_id", "reg_ts", F.to_date("reg_ts").alias("reg_date"), "n_registrations")


def maintain_daily_active_users(spark: SparkSession, source_root: str, state_dir: str,
                                max_files_per_trigger: int = 100) -> DataFrame:
    """Distinct active accounts per day."""
    return maintain_days(
        spark, source_root, state_dir, max_files_per_trigger,
        lambda log: ev.behavior_events(log).select(DAY, "user_id").distinct(),
        ev.daily_active_users).select(DAY, "active_users")
