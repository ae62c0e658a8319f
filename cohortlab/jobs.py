"""Job entry points over a warehouse root.

Each function takes a session and the root holding the tables
(``<root>/<name>.parquet``) and returns the job's result as a lazy DataFrame.
Parameters default to the canonical study: signups from 2017-03-01 to
2017-03-10, an early-purchase limit of three days, ten currency days from
2017-03-10.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.catalog import EXTRACTS_BY_NAME
from cohortlab.operators import currency as cur
from cohortlab.operators import events as ev
from cohortlab.operators import features as feat
from cohortlab.operators import purchase as pur
from cohortlab.operators import quality
from cohortlab.operators import sketches
from cohortlab.operators import users as us
from cohortlab.plans import retention as ret
from cohortlab.sources import tables

COHORT_FIRST = dt.date(2017, 3, 1)
COHORT_LAST = dt.date(2017, 3, 10)
SPAN_FIRST = dt.date(2017, 3, 1)
SPAN_LAST = dt.date(2017, 3, 28)
FOLDER_FIRST = dt.date(2017, 3, 1)
FOLDER_LAST = dt.date(2017, 3, 30)
CURRENCY_ANCHOR = dt.date(2017, 3, 10)
CURRENCY_DAYS = 10


def _log(spark, root):
    return tables.game_log(spark, root)


def _behavior(spark, root):
    return ev.behavior_events(_log(spark, root))


# ---- event log -------------------------------------------------------------

def behavior_events(spark: SparkSession, root: str) -> DataFrame:
    """Account events without system logs, with a text event code."""
    return _behavior(spark, root)


def registrations(spark: SparkSession, root: str) -> DataFrame:
    """Each account's earliest registration and its number of registrations."""
    return ev.registrations(_log(spark, root))


def new_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Newly registered accounts per day."""
    return ev.new_users_daily(ev.registrations(_log(spark, root)))


def event_extract(spark: SparkSession, root: str, name: str = "character_buy") -> DataFrame:
    """One event type with its payload; by default character purchases."""
    return ev.extract_event(_log(spark, root), EXTRACTS_BY_NAME[name])


def event_log_clean(spark: SparkSession, root: str) -> DataFrame:
    """Typed core events of the raw log, with catalog membership."""
    clean, _ = ev.clean_event_log(_log(spark, root), tables.log_codes(spark, root))
    return clean


def event_presence(spark: SparkSession, root: str, first_day: dt.date = FOLDER_FIRST,
                   last_day: dt.date = FOLDER_LAST) -> DataFrame:
    """Rows per folder hour and catalog event type, hours without rows included."""
    return quality.event_presence(spark, _log(spark, root), tables.log_codes(spark, root),
                                  first_day, last_day)


def hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct accounts per event hour and code."""
    return ev.hourly_event_counts(_log(spark, root))


def user_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per account and code over the whole log."""
    return ev.user_code_counts(_behavior(spark, root))


def top_active_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k accounts with the most behavior events."""
    return ev.top_active_users(ev.user_code_counts(_behavior(spark, root)), k)


def event_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each account's behavior events numbered from 1 in time order."""
    return ev.event_sequence(_behavior(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active accounts per day."""
    return ev.daily_active_users(_behavior(spark, root))


def daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active accounts per day from a fixed-size sketch."""
    return ev.daily_active_users_approx(_behavior(spark, root))


def heavy_users_approx(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least 1% of all behavior events."""
    found = sketches.heavy_hitters(_behavior(spark, root), "user_id", min_share)
    return found.select(F.col("key").alias("user_id"), F.col("n").alias("n_estimate"))


def log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per folder day, counts of rows with each kind of defect."""
    return quality.log_quality_report(_log(spark, root), tables.log_codes(spark, root))


# ---- features --------------------------------------------------------------

def user_day_features(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen retention features per account and day."""
    return feat.user_day_features(_log(spark, root))


def daily_item_spend(spark: SparkSession, root: str) -> DataFrame:
    """Cash and points spent on items and items bought, per account and day."""
    return feat.daily_item_spend(_log(spark, root))


# ---- user table ------------------------------------------------------------

def _accounts(spark, root):
    return us.user_table_dedup(tables.user_info(spark, root))


def user_table_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One current row per account."""
    return _accounts(spark, root)


def signup_cohort(spark: SparkSession, root: str, first: dt.date = COHORT_FIRST,
                  last: dt.date = COHORT_LAST) -> DataFrame:
    """Accounts that signed up in the range."""
    return us.signup_cohort(_accounts(spark, root), first, last)


def logins_since(spark: SparkSession, root: str, first: dt.date = COHORT_FIRST) -> DataFrame:
    """Signup date and latest login of accounts signed up on or after a day."""
    return us.logins_since(_accounts(spark, root), first)


def user_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Days from signup to latest login for every account."""
    return us.user_lifetime(_accounts(spark, root))


def cohort_retention_rate(spark: SparkSession, root: str, first: dt.date = SPAN_FIRST,
                          last: dt.date = SPAN_LAST) -> DataFrame:
    """Share of each signup day's accounts still logging in after two days."""
    return us.cohort_retention_rate(us.user_lifetime(_accounts(spark, root)), first, last)


# ---- retention -------------------------------------------------------------

def retention_features(spark: SparkSession, root: str, first: dt.date = COHORT_FIRST,
                       last: dt.date = COHORT_LAST) -> DataFrame:
    """Signup-day features and lifetime of a cohort, unlabeled and unfilled."""
    return ret.retention_features(_log(spark, root), tables.user_info(spark, root), first, last)


def retention_dataset(spark: SparkSession, root: str, first: dt.date = COHORT_FIRST,
                      last: dt.date = COHORT_LAST) -> DataFrame:
    """The labeled retention table of a cohort."""
    return ret.retention_dataset(_log(spark, root), tables.user_info(spark, root), first, last)


def retention_behavior(spark: SparkSession, root: str) -> DataFrame:
    """What retained and lost accounts did on their signup day, by feature."""
    return ret.retention_behavior(retention_dataset(spark, root))


def retention_currency_dataset(spark: SparkSession, root: str, first: dt.date = COHORT_FIRST,
                               last: dt.date = COHORT_LAST) -> DataFrame:
    """The labeled retention table with signup-day balances and spending."""
    return ret.retention_currency_dataset(_log(spark, root), tables.user_info(spark, root),
                                          tables.user_currency(spark, root), first, last)


def cohort_day_retention(spark: SparkSession, root: str, first: dt.date = SPAN_FIRST,
                         last: dt.date = SPAN_LAST) -> DataFrame:
    """Per registration day, accounts active on each following day."""
    return ev.cohort_day_retention(_behavior(spark, root), first, last)


# ---- first purchase --------------------------------------------------------

def _groups(spark, root):
    return pur.purchase_groups(_log(spark, root))


def cohort_events(spark: SparkSession, root: str) -> DataFrame:
    """Behavior events of registered accounts with registration time and age."""
    return _groups(spark, root).cohort


def first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """First cash purchase within three calendar days of registering."""
    return _groups(spark, root).first


def last_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Latest cash purchase and purchase count of registered accounts."""
    return pur.last_purchase(_groups(spark, root).summary)


def purchase_classes(spark: SparkSession, root: str) -> DataFrame:
    """Early buyer, late buyer or non-buyer for every registered account."""
    return pur.purchase_classes(_groups(spark, root).status)


def purchase_conversion_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per registration day, accounts in each purchase class."""
    return pur.purchase_conversion_daily(purchase_classes(spark, root))


def days_to_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Accounts by calendar age of their first cash purchase."""
    return pur.days_to_first_purchase(_groups(spark, root).summary)


def _labeled(spark, root):
    return pur.purchase_labels(_log(spark, root))


def pre_purchase_events(spark: SparkSession, root: str) -> DataFrame:
    """Early buyers' events strictly before their first purchase."""
    return _labeled(spark, root).where(F.col("buy") == 1).select("user_id", "ts", "code", "age_days")


def non_buyer_early_events(spark: SparkSession, root: str) -> DataFrame:
    """Non-buyers' events within three days of registering."""
    return _labeled(spark, root).where(F.col("buy") == 0).select("user_id", "ts", "code", "age_days")


def labeled_events(spark: SparkSession, root: str) -> DataFrame:
    """Buyers' pre-purchase and non-buyers' early events with the buy label."""
    return _labeled(spark, root).select("user_id", "ts", "code", "buy")


def purchase_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-account event counts of buyers and non-buyers, by code."""
    return pur.profiles_by_label(_labeled(spark, root))


def purchase_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer or non-buyer, a map of code counts and the buy label."""
    counts = pur.labeled_code_counts(labeled_events(spark, root))
    return pur.code_count_maps(counts)


def purchase_code_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The sorted list of codes that defines the purchase model's columns."""
    return pur.vocabulary_table(labeled_events(spark, root))


# ---- currency --------------------------------------------------------------

def currency_days_load(spark: SparkSession, root: str, anchor: dt.date = CURRENCY_ANCHOR,
                       n_days: int = CURRENCY_DAYS) -> DataFrame:
    """Ten days of the currency table with a typed day column."""
    return cur.currency_days(tables.user_currency(spark, root), anchor, n_days)


def currency_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of ten currency days in a repeatable order."""
    return cur.preview(currency_days_load(spark, root), cur.CURRENCY_COLUMNS, 5)


def currency_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals of cash charged and cash and points spent."""
    return cur.currency_daily_totals(tables.user_currency(spark, root))


def cash_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Cash charged per account and day, event log against currency table."""
    return cur.cash_reconciliation(_log(spark, root), tables.user_currency(spark, root))


def retention_dataset_backfill(spark: SparkSession, root: str, out_path: str | None = None,
                               first: dt.date = SPAN_FIRST, last: dt.date = SPAN_LAST) -> DataFrame:
    """Labeled retention rows for every signup day, written one partition per
    day and resumable; returns the written table. Without ``out_path`` a new
    folder under the shared working folder is used."""
    from cohortlab.session import unique_work_path
    out_path = out_path or unique_work_path(spark, "retention-backfill")
    ret.retention_backfill(spark, _log(spark, root), tables.user_info(spark, root), out_path,
                           first, last)
    return ret.read_backfill(spark, out_path)


# ---- writers ---------------------------------------------------------------

def write_clean_event_log(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the typed events (partitioned by folder day), the rejected rows
    with their reason, and per-folder-day kept/rejected counts under
    ``out_dir``; returns the counts."""
    log = _log(spark, root)
    clean, rejected = ev.clean_event_log(log, tables.log_codes(spark, root))
    from cohortlab.sources.sinks import write_partitioned, write_results
    write_partitioned(clean, f"{out_dir}/events", ["dt"])
    write_results(rejected, f"{out_dir}/rejected")
    write_results(ev.clean_counts_by_folder_day(log), f"{out_dir}/counts")
    return spark.read.parquet(f"{out_dir}/counts")


def write_user_day_features(spark: SparkSession, root: str, out_path: str,
                            first_day: dt.date | None = None,
                            last_day: dt.date | None = None) -> None:
    """Write the daily feature table partitioned by event_date. With a day
    range, only those days are recomputed and replaced; other days stay."""
    from cohortlab.functions.columns import ntz_literal
    from cohortlab.sources.dates import day_list
    from cohortlab.sources.sinks import replace_days
    log = _log(spark, root)
    if first_day is None:
        feat.user_day_features(log).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy("event_date").parquet(out_path)
    else:
        lo = dt.datetime.combine(first_day, dt.time())
        hi = dt.datetime.combine((last_day or first_day) + dt.timedelta(days=1), dt.time())
        log = log.where((F.col("now_2") >= ntz_literal(lo)) & (F.col("now_2") < ntz_literal(hi)))
        replace_days(feat.user_day_features(log), out_path, "event_date",
                     day_list(first_day, last_day or first_day))


def write_purchase_dataset(spark: SparkSession, root: str, out_dir: str) -> list[str]:
    """Write the purchase dataset in map form, its code vocabulary (sorted as
    text) and the wide zero-filled table over that vocabulary; returns the
    vocabulary."""
    from cohortlab.sources.sinks import write_results
    counts = pur.labeled_code_counts(labeled_events(spark, root)).checkpoint(eager=True)
    vocabulary = sorted(r["code"] for r in counts.select("code").distinct().collect())
    write_results(pur.code_count_maps(counts), f"{out_dir}/dataset")
    from cohortlab.functions.columns import code_column_name
    rows = [(i, c, code_column_name(c)) for i, c in enumerate(vocabulary)]
    write_results(spark.createDataFrame(rows, "position int, code string, column_name string"),
                  f"{out_dir}/vocabulary")
    write_results(pur.wide_counts(counts, vocabulary), f"{out_dir}/wide")
    return vocabulary


def signup_day_profile(spark: SparkSession, root: str, first: dt.date = SPAN_FIRST,
                       last: dt.date = SPAN_LAST) -> DataFrame:
    """Per signup day: accounts, mean signup-day features, retained share."""
    return ret.signup_day_profile(_log(spark, root), tables.user_info(spark, root), first, last)


def first_hours_curve(spark: SparkSession, root: str, hours: int = 100) -> DataFrame:
    """Per registration day, mean events per account in each early hour."""
    frames = _groups(spark, root)
    return pur.first_hours_curve(frames.regs, frames.cohort, hours)
