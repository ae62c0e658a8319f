"""Event-log operators: cleaning, extracts, registrations, counts, sequences.

All take the raw log (the ``game_log`` layout) or the behavior stream it
derives, and return DataFrames; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.functions.catalog import REGISTER, SYSTEM_LOG_ID, Extract
from cohortlab.functions.columns import event_code, hour_of, is_code, user_key
from cohortlab.operators.small import distinct_codes
from cohortlab.session import shared_dir, ship_package
from cohortlab.sources.dates import as_date


def behavior_events(log: DataFrame, exclude_log_ids: Sequence[int] = (SYSTEM_LOG_ID,)) -> DataFrame:
    """Account behavior: rows with id, time and log id, system log ids removed.

    Columns: user_id (lower-cased), ts, code ('logid-logdetailid', '0' when
    logdetailid is null), event_date. Repeated rows are kept.
    """
    kept = log.where(
        F.col("channeluserid").isNotNull()
        & F.col("now_2").isNotNull()
        & F.col("logid").isNotNull()
        & ~F.col("logid").isin(list(exclude_log_ids)))
    return kept.select(
        user_key().alias("user_id"),
        F.col("now_2").alias("ts"),
        event_code().alias("code"),
        F.to_date("now_2").alias("event_date"))


def behavior_events_of(log: DataFrame, code: tuple[int, int]) -> DataFrame:
    """Behavior events of one event type, filtered on the raw ids so the scan
    can push the filter down."""
    return behavior_events(log.where(is_code(code)))


def registrations(log: DataFrame) -> DataFrame:
    """Each account's earliest registration (event 1-1 with a time).

    Columns: user_id, reg_ts, reg_date, n_registrations (repeats included).
    """
    regs = log.where(is_code(REGISTER) & F.col("channeluserid").isNotNull()
                     & F.col("now_2").isNotNull())
    return (regs.groupBy(user_key().alias("user_id"))
                .agg(F.min("now_2").alias("reg_ts"), F.count(F.lit(1)).alias("n_registrations"))
                .select("user_id", "reg_ts", F.to_date("reg_ts").alias("reg_date"),
                        "n_registrations"))


def new_users_daily(regs: DataFrame) -> DataFrame:
    """Newly registered accounts per registration day."""
    return regs.groupBy("reg_date").agg(F.count(F.lit(1)).alias("new_users"))


def extract_event(log: DataFrame, extract: Extract) -> DataFrame:
    """One event type with its user, time and payload columns.

    Rows with a null id never match; ts may be null; payload nulls are kept.
    """
    rows = log.where(is_code(extract.code) & F.col("channeluserid").isNotNull())
    return rows.select(user_key().alias("user_id"), F.col("now_2").alias("ts"),
                       *[F.col(c) for c in extract.payload])


def clean_event_log(log: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into typed core events and rejected rows.

    A row is rejected when its id, time or log id is null; ``reason`` names the
    first missing part. Kept rows carry ``known``: whether the code is in the
    catalog. Returns (clean, rejected).
    """
    reason = (F.when(F.col("channeluserid").isNull(), F.lit("null_user"))
               .when(F.col("now_2").isNull(), F.lit("null_time"))
               .when(F.col("logid").isNull(), F.lit("null_log_id")))
    tagged = log.withColumn("reject_reason", reason)
    kept = tagged.where(F.col("reject_reason").isNull())
    catalog = distinct_codes(codes).withColumn("known", F.lit(True))
    clean = kept.join(catalog, ["logid", "logdetailid"], "left").select(
        user_key().alias("user_id"),
        F.col("now_2").alias("ts"),
        F.col("logid").alias("log_id"),
        F.col("logdetailid").alias("detail_id"),
        event_code().alias("code"),
        F.to_date("now_2").alias("event_date"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "dt", "hh")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return clean, rejected


def clean_counts_by_folder_day(log: DataFrame) -> DataFrame:
    """Rows kept and rejected by the cleaning rule, per folder day."""
    rejected = (F.col("channeluserid").isNull() | F.col("now_2").isNull()
                | F.col("logid").isNull())
    return (log.groupBy("dt")
               .agg(F.count(F.when(~rejected, 1)).alias("kept"),
                    F.count(F.when(rejected, 1)).alias("rejected")))


def hourly_user_counts(log: DataFrame) -> DataFrame:
    """Rows per event hour, code and account, by event time."""
    rows = log.where(F.col("now_2").isNotNull() & F.col("logid").isNotNull()
                     & F.col("logdetailid").isNotNull())
    return (rows.groupBy(hour_of("now_2").alias("hour"), event_code().alias("code"),
                         user_key().alias("user_id"))
                .agg(F.count(F.lit(1)).alias("n")))


def hourly_event_counts(log: DataFrame) -> DataFrame:
    """Rows and distinct accounts per event hour and code, by event time."""
    return hourly_user_counts(log).groupBy("hour", "code").agg(
        F.sum("n").alias("n"), F.count("user_id").alias("users"))


def user_code_counts(events: DataFrame) -> DataFrame:
    """Rows per (user_id, code) of a behavior stream."""
    return events.groupBy("user_id", "code").agg(F.count(F.lit(1)).alias("n"))


def top_active_users(code_counts: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the most events; ties broken by user_id.

    Per-account totals come from the (user, code) counts, so each account is
    pre-aggregated before the top-k, which keeps k rows per partition.
    """
    totals = code_counts.groupBy("user_id").agg(F.sum("n").alias("n"))
    top = totals.orderBy(F.desc("n"), F.asc("user_id")).limit(k)
    order = Window.orderBy(F.desc("n"), F.asc("user_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "user_id", "n")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct active accounts per calendar day."""
    return (events.groupBy("event_date")
                  .agg(F.countDistinct("user_id").alias("active_users")))


def daily_active_users_approx(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct active accounts per day from a HyperLogLog++ sketch.

    Memory per day is fixed by ``rsd`` (about 50 KB at 0.005); the estimate
    hashes the id, so repeated rows and partitioning do not change it.
    """
    return (events.groupBy("event_date")
                  .agg(F.approx_count_distinct("user_id", rsd).alias("active_users")))


def event_sequence(events: DataFrame) -> DataFrame:
    """Number each account's events from 1 in time order (ties by code).

    The events are sorted into ranges by account, time and code, so a busy
    account lies in several tasks, and even one second of it can. Each task
    numbers its part of every account. Only accounts that began in an earlier
    range go on from a total, at most one for each range. The sorted events are
    checkpointed, as the ranges must not change in between."""
    spark = events.sparkSession
    ship_package(spark)
    shared_dir(spark)
    order = ["user_id", "ts", "code", "_row"]  # the row number parts equal events

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last, count = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            users = batch.column("user_id")
            starts = np.flatnonzero(pc.not_equal(users[1:], users[:-1]).to_numpy(zero_copy_only=False)) + 1
            starts = np.concatenate([[0], starts])
            sizes = np.diff(starts, append=len(users))
            nth = np.arange(len(users)) - np.repeat(starts, sizes) + 1
            if users[0].as_py() == last:
                nth[:sizes[0]] += count
            last, count = users[-1].as_py(), int(nth[-1])
            yield pa.record_batch([*batch.columns, pa.array(nth), pa.array(np.full(len(users), task))],
                                  ["user_id", "ts", "code", "nth", "range"])

    rows = events.select("user_id", "ts", "code").withColumn("_row", F.monotonically_increasing_id())
    schema = StructType([*rows.schema.fields[:3], *StructType.fromDDL("nth long, range long").fields])
    laid = (rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
                .mapInArrow(number, schema).checkpoint(eager=True))
    earlier = Window.partitionBy("user_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (laid.groupBy("user_id", "range").agg(F.max("nth").alias("n"))
                   .select("user_id", "range", F.sum("n").over(earlier).alias("before"))
                   .where("before IS NOT NULL"))
    return laid.join(F.broadcast(carried), ["user_id", "range"], "left").select(
        "user_id", "ts", "code", (F.col("nth") + F.coalesce("before", F.lit(0))).alias("seq"))


def cohort_day_retention(events: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """The retention curve: per registration day in [first, last] and day since
    then, the registered accounts, how many are active that day, and the rate.

    One grouping gives an account's registration and its active days, a set
    no longer than the range. A registration is itself behavior, so everyone
    is active on day 0, and that day's count is the number of accounts."""
    first, last = as_date(first), as_date(last)
    in_range = F.col("event_date").between(F.lit(first), F.lit(last))
    registered = F.col("code") == "-".join(map(str, REGISTER))
    accounts = (events.groupBy("user_id")
                      .agg(F.min(F.when(registered, F.col("event_date"))).alias("reg_date"),
                           F.collect_set(F.when(in_range, F.col("event_date"))).alias("days"))
                      .where(F.col("reg_date").between(F.lit(first), F.lit(last))))
    active = (accounts.select("reg_date", F.explode("days").alias("day"))
                      .where(F.col("day") >= F.col("reg_date"))
                      .groupBy("reg_date", F.datediff("day", "reg_date").alias("day_number"))
                      .agg(F.count(F.lit(1)).alias("active")))
    curves = active.groupBy("reg_date").agg(
        F.map_from_entries(F.collect_list(F.struct("day_number", "active"))).alias("curve"))
    count_on = lambda day: F.coalesce(F.try_element_at("curve", day), F.lit(0).cast("long"))
    return (curves.select("reg_date", "curve", F.explode(F.sequence(
                      F.lit(0), F.datediff(F.lit(last), "reg_date"))).alias("day_number"))
                  .select("reg_date", "day_number", count_on(F.lit(0)).alias("registered"),
                          count_on(F.col("day_number")).alias("active"))
                  .withColumn("rate", F.col("active") / F.col("registered")))
