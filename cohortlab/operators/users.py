"""User-table operators: one current row per account, cohorts, lifetimes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import iso_date, user_key
from cohortlab.sources.dates import as_date


def user_table_dedup(users: DataFrame) -> DataFrame:
    """One row per lower-cased account id: the row with the latest updated_at,
    then the latest login_time (null lowest).

    A max over a struct is an ordinary combinable aggregate, so each partition
    reduces its rows before the shuffle, however many rows an account has.
    """
    latest = (users.groupBy(user_key().alias("user_id"))
                   .agg(F.max(F.struct(
                        F.col("updated_at"),
                        F.col("login_time"),
                        F.col("datedt"))).alias("row")))
    return latest.select(
        "user_id",
        iso_date(F.col("row.datedt")).alias("signup_date"),
        F.col("row.login_time").alias("last_login"),
        F.col("row.updated_at").alias("updated_at"))


def signup_cohort(accounts: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Accounts whose signup_date lies in [first, last]."""
    return (accounts.where(F.col("signup_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
                    .select("user_id", "signup_date"))


def logins_since(accounts: DataFrame, first: str | dt.date) -> DataFrame:
    """Signup date and latest login of accounts that signed up on or after ``first``."""
    return (accounts.where(F.col("signup_date") >= F.lit(as_date(first)))
                    .select("user_id", "signup_date", "last_login"))


def lifetime_days(last_login: str = "last_login", signup_date: str = "signup_date"):
    """Calendar days from the signup day to the day of the latest login,
    i.e. whole days since midnight of the signup day, rounded down."""
    return F.datediff(F.to_date(F.col(last_login)), F.col(signup_date)).cast("long")


def user_lifetime(accounts: DataFrame) -> DataFrame:
    """Every account with its signup date, latest login and lifetime in days."""
    return accounts.select("user_id", "signup_date", "last_login",
                           lifetime_days().alias("lifetime_days"))


def cohort_retention_rate(lifetimes: DataFrame, first: str | dt.date, last: str | dt.date,
                          days: int = 2) -> DataFrame:
    """Per signup day in range: accounts, those with lifetime over ``days``, and the share."""
    in_range = lifetimes.where(
        F.col("signup_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    return (in_range.groupBy("signup_date")
                    .agg(F.count(F.lit(1)).alias("accounts"),
                         F.count(F.when(F.col("lifetime_days") > days, 1)).alias("retained"))
                    .withColumn("rate", F.col("retained") / F.col("accounts")))
