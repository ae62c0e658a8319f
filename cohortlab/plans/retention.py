"""Retention: will a new account still log in more than two days after signup?

The cohort comes from the deduplicated user table; its features are the
account's activity on its signup day; the label comes from the latest login.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.catalog import FEATURE_NAMES
from cohortlab.functions.columns import ntz_literal
from cohortlab.operators.currency import BALANCE_COLUMNS, currency_days, daily_balances
from cohortlab.operators.features import aggregate_features, feature_rows
from cohortlab.operators.users import lifetime_days, user_table_dedup
from cohortlab.sources import fs, tables
from cohortlab.sources.dates import as_date, day_list
from cohortlab.sources.sinks import replace_days, write_results

RETAINED_AFTER_DAYS = 2


def _log_between(log: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Log rows whose event time falls on a day in [first, last]; a range on
    now_2 that the Parquet scan can use."""
    return log.where((F.col("now_2") >= ntz_literal(dt.datetime.combine(first, dt.time())))
                     & (F.col("now_2") < ntz_literal(
                         dt.datetime.combine(last + dt.timedelta(days=1), dt.time()))))


def retention_features(log: DataFrame, users: DataFrame, first: str | dt.date,
                       last: str | dt.date) -> DataFrame:
    """Signup-day features and lifetime of the accounts that signed up in
    [first, last]; features are null for accounts with no feature event on
    their signup day, lifetime null without a recorded login."""
    first, last = as_date(first), as_date(last)
    accounts = user_table_dedup(users)
    cohort = (accounts.where(F.col("signup_date").between(F.lit(first), F.lit(last)))
                      .select("user_id", "signup_date",
                              lifetime_days().alias("lifetime_days")))
    daily = aggregate_features(feature_rows(_log_between(log, first, last)))
    joined = cohort.join(daily.withColumnRenamed("event_date", "signup_date"),
                         ["user_id", "signup_date"], "left")
    return joined.select("user_id", "signup_date", *FEATURE_NAMES, "lifetime_days")


def label_retention(features: DataFrame, days: int = RETAINED_AFTER_DAYS) -> DataFrame:
    """Zero-fill features and lifetime, and add survival = lifetime_days > days."""
    filled = features.na.fill(0, FEATURE_NAMES + ["lifetime_days"])
    return filled.withColumn("survival", (F.col("lifetime_days") > days).cast("int"))


def retention_dataset(log: DataFrame, users: DataFrame, first: str | dt.date,
                      last: str | dt.date) -> DataFrame:
    """The labeled retention table: user_id, 14 features, lifetime_days, survival."""
    labeled = label_retention(retention_features(log, users, first, last))
    return labeled.select("user_id", *FEATURE_NAMES, "lifetime_days", "survival")


def build_retention_dataset(spark: SparkSession, root: str, out_path: str,
                            first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Entry point: build the labeled table for a signup range and write it as
    gzip-compressed Parquet; returns the written table."""
    df = retention_dataset(tables.game_log(spark, root), tables.user_info(spark, root), first, last)
    write_results(df, out_path, compression="gzip")
    return spark.read.parquet(out_path)


BACKFILL_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType())]
    + [T.StructField(n, T.LongType()) for n in FEATURE_NAMES]
    + [T.StructField("lifetime_days", T.LongType()), T.StructField("survival", T.IntegerType()),
       T.StructField("signup_date", T.DateType())])


def _written_days(spark: SparkSession, out_path: str) -> set[str]:
    """Signup days whose partition was committed."""
    return {name.split("=", 1)[1] for name, is_dir in fs.list_children(spark, out_path)
            if is_dir and name.startswith("signup_date=")}


def retention_backfill(spark: SparkSession, log: DataFrame, users: DataFrame, out_path: str,
                       first: str | dt.date, last: str | dt.date,
                       days_per_job: int = 7, resume: bool = False) -> list[str]:
    """Build the labeled table for every signup day in [first, last], one
    cohort per day, written as one partition per signup_date.

    Days are processed in groups of ``days_per_job``; each group is one job
    whose commit replaces exactly its days' partitions, so a new run brings
    later logins into every day's labels. ``resume`` continues a run that was
    stopped: days already written are skipped. Every account has one signup date, so the per-day cohorts are
    disjoint and a group of days is computed in one pass. Returns the days
    written by this call.
    """
    days = day_list(first, last)
    done = _written_days(spark, out_path) if resume else set()
    todo = [d for d in days if d not in done]
    for start in range(0, len(todo), days_per_job):
        group = todo[start:start + days_per_job]
        lo, hi = as_date(group[0]), as_date(group[-1])
        features = retention_features(log, users, lo, hi).where(
            F.col("signup_date").isin([as_date(d) for d in group]))
        labeled = label_retention(features).select(
            "user_id", *FEATURE_NAMES, "lifetime_days", "survival", "signup_date")
        replace_days(labeled, out_path, "signup_date", group)
    return todo


def read_backfill(spark: SparkSession, out_path: str) -> DataFrame:
    df = spark.read.schema(BACKFILL_SCHEMA).parquet(out_path)
    return df.select("signup_date", "user_id", *FEATURE_NAMES, "lifetime_days", "survival")


def signup_day_profile(log: DataFrame, users: DataFrame, first: str | dt.date,
                       last: str | dt.date) -> DataFrame:
    """Per signup day of [first, last]: accounts, the mean of each zero-filled
    signup-day feature and the retained share, to watch the model's input
    and label drift from cohort to cohort."""
    labeled = label_retention(retention_features(log, users, first, last))
    return (labeled.groupBy("signup_date")
                   .agg(F.count(F.lit(1)).alias("accounts"),
                        *[F.avg(n).alias(f"mean_{n}") for n in FEATURE_NAMES],
                        F.avg("survival").alias("retained_share")))


def retention_behavior(labeled: DataFrame) -> DataFrame:
    """Per feature of a labeled retention table: its mean among retained and
    among lost accounts, and the share of each group in which it is above 0."""
    def measures(name: str) -> Column:
        group = lambda survival, value: F.avg(F.when(F.col("survival") == survival, value))
        used = (F.col(name) > 0).cast("int")
        return F.struct(F.lit(name).alias("feature"),
                        group(1, F.col(name)).alias("retained_mean"), group(0, F.col(name)).alias("lost_mean"),
                        group(1, used).alias("retained_share"), group(0, used).alias("lost_share"))

    return labeled.agg(F.array(*map(measures, FEATURE_NAMES)).alias("rows")).select(F.inline("rows"))


def retention_currency_dataset(log: DataFrame, users: DataFrame, currency: DataFrame,
                               first: str | dt.date, last: str | dt.date) -> DataFrame:
    """The labeled retention table with each account's balances and spending of
    its signup day; repeated currency rows count once, absent values are 0."""
    first, last = as_date(first), as_date(last)
    daily = daily_balances(currency_days(currency, first, (last - first).days + 1))
    labeled = label_retention(retention_features(log, users, first, last))
    joined = labeled.join(daily.withColumnRenamed("event_date", "signup_date"),
                          ["user_id", "signup_date"], "left").na.fill(0, BALANCE_COLUMNS)
    return joined.select("user_id", *FEATURE_NAMES, *BALANCE_COLUMNS, "lifetime_days", "survival")
