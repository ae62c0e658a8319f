"""First-purchase analysis: how do new accounts that buy early behave before
buying, compared with accounts that never buy?

Accounts are those with a registration (1-1) in the log. An event's age is
its calendar date minus the registration date, so it may be negative.
Early buyers have a cash purchase (2-1) of age at most ``days``; their events
are those strictly before that first purchase. Non-buyers have no cash
purchase at all; their events are those of age at most ``days``. Accounts
that buy only later are in neither group. The groups are observed over
windows of different lengths, so event counts carry some of the label.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.catalog import CASH_PURCHASE, REGISTER
from cohortlab.functions.columns import code_column_name, is_any_code, is_code, user_key
from cohortlab.operators.events import behavior_events, user_code_counts
from cohortlab.operators.small import join_many_to_one

EARLY_DAYS = 3


def cohort_events(events: DataFrame, regs: DataFrame) -> DataFrame:
    """Behavior events of registered accounts with reg_ts and calendar age.

    Many events meet one registration row per account; the events of busy
    accounts are dealt over several tasks.
    """
    return (join_many_to_one(events, regs.select("user_id", "reg_ts", "reg_date"), "user_id")
                  .select("user_id", "ts", "code", "reg_ts",
                          F.datediff("event_date", "reg_date").alias("age_days")))


def account_status(log: DataFrame, days: int = EARLY_DAYS) -> DataFrame:
    """One row per registered account: registration, first cash purchase of any
    age, first of age at most ``days`` (null when none), last, and their count.

    Ages have no lower bound, so an account's first purchase is its first early
    one or it has none. That makes the table one grouping of the registrations
    and purchases, combined map-side, without a join.
    """
    bought = F.when(is_code(CASH_PURCHASE), F.col("now_2"))
    events = log.where(is_any_code([REGISTER, CASH_PURCHASE]) & F.col("channeluserid").isNotNull()
                       & F.col("now_2").isNotNull())
    return (events.groupBy(user_key().alias("user_id"))
                  .agg(F.min(F.when(is_code(REGISTER), F.col("now_2"))).alias("reg_ts"),
                       F.min(bought).alias("first_any_ts"),
                       F.max(bought).alias("last_purchase_ts"),
                       F.count(bought).alias("n_purchases"))
                  .where(F.col("reg_ts").isNotNull())
                  .withColumn("reg_date", F.to_date("reg_ts"))
                  .withColumn("first_early_ts", F.when(
                      F.datediff(F.to_date("first_any_ts"), "reg_date") <= days, F.col("first_any_ts"))))


def first_purchase(summary: DataFrame) -> DataFrame:
    """Each account's first cash purchase of age at most the early limit."""
    return (summary.where(F.col("first_early_ts").isNotNull())
                   .select("user_id", "reg_ts",
                           F.col("first_early_ts").alias("first_purchase_ts"),
                           F.datediff(F.to_date("first_early_ts"), "reg_date").alias("age_days")))


def last_purchase(summary: DataFrame) -> DataFrame:
    """Latest cash purchase and purchase count of each registered account."""
    return summary.select("user_id", "last_purchase_ts", "n_purchases")


def purchase_classes(status: DataFrame) -> DataFrame:
    """'buyer', 'late_buyer' or 'non_buyer' for every registered account."""
    cls = (F.when(F.col("first_early_ts").isNotNull(), F.lit("buyer"))
            .when(F.col("first_any_ts").isNotNull(), F.lit("late_buyer"))
            .otherwise(F.lit("non_buyer")))
    return status.select("user_id", "reg_date", cls.alias("class"))


def purchase_conversion_daily(classes: DataFrame) -> DataFrame:
    """Per registration day: registered accounts and how many fall in each class."""
    return (classes.groupBy("reg_date")
                   .agg(F.count(F.lit(1)).alias("registered"),
                        F.count(F.when(F.col("class") == "buyer", 1)).alias("buyers"),
                        F.count(F.when(F.col("class") == "late_buyer", 1)).alias("late_buyers"),
                        F.count(F.when(F.col("class") == "non_buyer", 1)).alias("non_buyers")))


def days_to_first_purchase(summary: DataFrame) -> DataFrame:
    """How many accounts make their first cash purchase at each calendar age."""
    ages = summary.select(F.datediff(F.to_date("first_any_ts"), "reg_date").alias("age_days"))
    return ages.groupBy("age_days").agg(F.count(F.lit(1)).alias("accounts"))


def pre_purchase_events(cohort: DataFrame, first: DataFrame) -> DataFrame:
    """Every cohort event of an early buyer strictly before its first purchase."""
    cut = first.select("user_id", "first_purchase_ts")
    return (cohort.join(cut, "user_id")
                  .where(F.col("ts") < F.col("first_purchase_ts"))
                  .select("user_id", "ts", "code", "age_days"))


def non_buyer_early_events(cohort: DataFrame, summary: DataFrame, days: int = EARLY_DAYS) -> DataFrame:
    """Cohort events of age at most ``days`` of accounts with no cash purchase."""
    buyers = summary.select("user_id")
    return (cohort.where(F.col("age_days") <= days)
                  .join(buyers, "user_id", "left_anti")
                  .select("user_id", "ts", "code", "age_days"))


def labeled_events(buyer_events: DataFrame, non_buyer_events: DataFrame) -> DataFrame:
    """Buyers' pre-purchase events (buy = 1) and non-buyers' early events (buy = 0)."""
    cols = ["user_id", "ts", "code"]
    return (buyer_events.select(*cols, F.lit(1).alias("buy"))
            .unionByName(non_buyer_events.select(*cols, F.lit(0).alias("buy"))))


def mean_event_profile(events: DataFrame) -> DataFrame:
    """Mean per-account count of each code, over accounts that did it at least once."""
    return user_code_counts(events).groupBy("code").agg(F.avg("n").alias("mean"))


def compare_profiles(buyer_events: DataFrame, non_buyer_events: DataFrame) -> DataFrame:
    """code, buyer_mean, non_buyer_mean for every code seen among buyers."""
    buyers = mean_event_profile(buyer_events).withColumnRenamed("mean", "buyer_mean")
    others = mean_event_profile(non_buyer_events).withColumnRenamed("mean", "non_buyer_mean")
    return buyers.join(others, "code", "left").select("code", "buyer_mean", "non_buyer_mean")


def labeled_code_counts(labeled: DataFrame) -> DataFrame:
    """Events per (user_id, buy, code) of the labeled stream."""
    return labeled.groupBy("user_id", "buy", "code").agg(F.count(F.lit(1)).alias("n"))


def code_count_maps(counts: DataFrame) -> DataFrame:
    """One row per account: code -> count (codes with count 0 absent), and buy.

    The collected list per account is bounded by the number of event codes.
    """
    return (counts.groupBy("user_id", "buy")
                  .agg(F.map_from_entries(F.collect_list(F.struct("code", "n"))).alias("code_counts"))
                  .select("user_id", "code_counts", "buy"))


def code_vocabulary(labeled: DataFrame) -> list[str]:
    """Distinct codes of the labeled stream sorted as text (bounded by the
    number of event codes, so it is brought to the driver)."""
    rows = labeled.select("code").distinct().collect()
    return sorted(r["code"] for r in rows)


def vocabulary_table(labeled: DataFrame) -> DataFrame:
    """The vocabulary as a table: position from 0 in text order, code, column name.

    The distinct codes are few (bounded by the code space), so numbering them
    in a single ordered window is cheap."""
    codes = labeled.select("code").distinct()
    return codes.select(
        (F.row_number().over(Window.orderBy("code")) - 1).cast("int").alias("position"),
        "code",
        F.concat(F.lit("e_"), F.regexp_replace("code", "-", "_")).alias("column_name"))


def wide_counts(counts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """One zero-filled count column per vocabulary code, named e_<code>;
    codes outside the vocabulary are ignored."""
    vocabulary = list(vocabulary)
    pivoted = (counts.where(F.col("code").isin(vocabulary))
                     .groupBy("user_id", "buy").pivot("code", vocabulary).agg(F.sum("n")))
    cols = [F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(code_column_name(c))
            for c in vocabulary]
    users = counts.select("user_id", "buy").distinct()
    return (users.join(pivoted, ["user_id", "buy"], "left")
                 .select("user_id", *cols, "buy"))


class PurchaseFrames:
    """The building blocks of the purchase jobs for one raw log.

    All frames are lazy and made on first use.
    """

    def __init__(self, log: DataFrame, days: int = EARLY_DAYS):
        from cohortlab.operators.events import registrations
        self.days = days
        self.events = behavior_events(log)                          # behavior events
        self.regs = registrations(log)                              # earliest registration
        self.status = account_status(log, days)                     # registration and purchases
        self.summary = self.status.where("n_purchases > 0")         # the same of accounts that bought
        self.first = first_purchase(self.summary)                   # first early purchase

    @cached_property
    def cohort(self) -> DataFrame:
        """Behavior events of registered accounts, with registration and age."""
        return cohort_events(self.events, self.regs)

    @cached_property
    def buyer_events(self) -> DataFrame:
        """Early buyers' events before their first purchase."""
        return pre_purchase_events(self.cohort, self.first)

    @cached_property
    def non_buyer_events(self) -> DataFrame:
        """Non-buyers' events of age at most the early limit."""
        return non_buyer_early_events(self.cohort, self.summary, self.days)


def purchase_groups(log: DataFrame, days: int = EARLY_DAYS) -> PurchaseFrames:
    """All building blocks of the purchase jobs from one raw log."""
    return PurchaseFrames(log, days)


def labeled_stream(events: DataFrame, status: DataFrame, days: int = EARLY_DAYS) -> DataFrame:
    """Cohort events with ``buy``: 1 for an early buyer's events strictly
    before its first purchase, 0 for a non-buyer's events of age at most
    ``days``; other events are dropped. One join of the events with the
    per-account status table gives both groups, their ages and the label."""
    joined = join_many_to_one(events, status, "user_id").withColumn(
        "age_days", F.datediff("event_date", "reg_date"))
    buy = (F.when(F.col("first_early_ts").isNotNull() & (F.col("ts") < F.col("first_early_ts")), F.lit(1))
            .when(F.col("first_any_ts").isNull() & (F.col("age_days") <= days), F.lit(0)))
    return (joined.withColumn("buy", buy).where(F.col("buy").isNotNull())
                  .select("user_id", "ts", "code", "age_days", "buy"))


def profiles_by_label(labeled: DataFrame) -> DataFrame:
    """code, buyer_mean, non_buyer_mean from labeled events in one grouping:
    per-account counts, then the mean of each group per code; codes never
    seen among buyers are left out."""
    counts = labeled_code_counts(labeled)
    means = counts.groupBy("code").agg(
        F.avg(F.when(F.col("buy") == 1, F.col("n"))).alias("buyer_mean"),
        F.avg(F.when(F.col("buy") == 0, F.col("n"))).alias("non_buyer_mean"))
    return means.where(F.col("buyer_mean").isNotNull())


def purchase_labels(log: DataFrame, days: int = EARLY_DAYS) -> DataFrame:
    """The labeled stream of a raw log."""
    status = account_status(log, days).select("user_id", "reg_ts", "reg_date", "first_any_ts",
                                              "first_early_ts")
    return labeled_stream(behavior_events(log), status, days)


def first_hours_activity(cohort: DataFrame, hours: int = 100) -> DataFrame:
    """Per registration day and hour since registering (0 .. hours-1): the
    registered accounts of that day and their mean number of behavior events
    in that hour, accounts without events counting as zero."""
    age_hours = F.floor(F.timestamp_diff("SECOND", F.col("reg_ts"), F.col("ts")) / 3600).cast("int")
    per_hour = (cohort.select("user_id", F.to_date("reg_ts").alias("reg_date"), age_hours.alias("hour"))
                      .where((F.col("hour") >= 0) & (F.col("hour") < hours))
                      .groupBy("reg_date", "hour").agg(F.count(F.lit(1)).alias("events")))
    return per_hour


def first_hours_curve(regs: DataFrame, cohort: DataFrame, hours: int = 100) -> DataFrame:
    """The onboarding curve: reg_date, hour, accounts, mean_events."""
    accounts = regs.groupBy("reg_date").agg(F.count(F.lit(1)).alias("accounts"))
    grid = accounts.select("reg_date", "accounts",
                           F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour"))
    counts = first_hours_activity(cohort, hours)
    return (grid.join(counts, ["reg_date", "hour"], "left")
                .select("reg_date", "hour", "accounts",
                        (F.coalesce(F.col("events"), F.lit(0)) / F.col("accounts")).alias("mean_events")))
