"""The daily currency table: loading a run of days, previews and daily totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.catalog import CASH_PURCHASE
from cohortlab.functions.columns import iso_date, is_code, user_key
from cohortlab.sources.dates import as_date

CURRENCY_COLUMNS = ["datedt", "channeluserid", "mycash", "mypoint", "chargecash", "usecash",
                    "usepoint"]
BALANCE_COLUMNS = CURRENCY_COLUMNS[2:]


def currency_days(currency: DataFrame, anchor: str | dt.date, n_days: int) -> DataFrame:
    """Every row of the ``n_days`` days from ``anchor``, compared as dates,
    with all columns plus event_date. Days without rows add nothing."""
    start = as_date(anchor)
    end = start + dt.timedelta(days=n_days - 1)
    # The same range on the text column reaches the scan.
    in_text = currency.where(F.col("datedt").between(start.isoformat(), end.isoformat()))
    with_day = in_text.withColumn("event_date", iso_date("datedt"))
    return with_day.where(F.col("event_date").between(F.lit(start), F.lit(end)))


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total, repeatable order, with rank 1..n.

    ``limit`` after ``orderBy`` is planned as a per-partition top-n."""
    sort = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*sort).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*sort)).cast("int").alias("rank"), *order)


def currency_daily_totals(currency: DataFrame) -> DataFrame:
    """Per day: distinct accounts, cash charged, cash and points spent
    (rows identical in all columns count once)."""
    rows = currency.select(*CURRENCY_COLUMNS).distinct()
    return (rows.groupBy(iso_date("datedt").alias("event_date"))
                .agg(F.countDistinct(user_key()).alias("accounts"),
                     F.coalesce(F.sum("chargecash"), F.lit(0)).cast("long").alias("charged"),
                     F.coalesce(F.sum("usecash"), F.lit(0)).cast("long").alias("cash_spent"),
                     F.coalesce(F.sum("usepoint"), F.lit(0)).cast("long").alias("points_spent")))


def daily_balances(days: DataFrame) -> DataFrame:
    """Per account and day: the largest balances and the summed charges and
    spending. Rows that differ at most in the id's case count once."""
    rows = days.withColumn("channeluserid", user_key()).distinct()
    return (rows.groupBy(F.col("channeluserid").alias("user_id"), "event_date")
                .agg(*[F.max(c).alias(c) for c in ("mycash", "mypoint")],
                     *[F.sum(c).alias(c) for c in ("chargecash", "usecash", "usepoint")]))


def cash_reconciliation(log: DataFrame, currency: DataFrame) -> DataFrame:
    """Cash charged per account and day in the event log and in the currency
    table, and the difference, wherever either is not 0.

    A purchase delivered again (equal but for its folder and the id's case)
    counts once. Both sides are stacked and summed in one grouping, so an
    account or day that only one side knows needs no outer join."""
    purchases = (log.where(is_code(CASH_PURCHASE) & F.col("channeluserid").isNotNull()
                           & F.col("now_2").isNotNull())
                    .drop("dt", "hh").withColumn("channeluserid", user_key()).distinct())
    charges = currency.withColumn("channeluserid", user_key()).distinct()
    none = F.lit(0).cast("long")
    both = purchases.select(
        F.to_date("now_2").alias("event_date"), F.col("channeluserid").alias("user_id"),
        F.col("usecash").alias("log_cash"), none.alias("table_cash")).unionByName(charges.select(
            iso_date("datedt").alias("event_date"), F.col("channeluserid").alias("user_id"),
            none.alias("log_cash"), F.col("chargecash").alias("table_cash")))
    return (both.where(F.col("event_date").isNotNull()).groupBy("event_date", "user_id")
                .agg(*[F.coalesce(F.sum(c), none).alias(c) for c in ("log_cash", "table_cash")])
                .where((F.col("log_cash") != 0) | (F.col("table_cash") != 0))
                .withColumn("difference", F.col("log_cash") - F.col("table_cash")))
