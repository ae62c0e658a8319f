"""Daily per-account activity features.

The fourteen retention features are conditional aggregates over one grouping
of the log by (event_date, user_id): one scan, one shuffle, no joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.catalog import FEATURE_CODES, FEATURES, ITEM_BUY, Feature
from cohortlab.functions.columns import is_any_code, is_code, user_key


def _feature_aggregate(feature: Feature) -> Column:
    value = F.when(is_code(feature.code), F.col(feature.column))
    if feature.kind == "sum":
        return F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(feature.name)
    return F.count(value).alias(feature.name)


def feature_rows(log: DataFrame) -> DataFrame:
    """Log rows that feed a feature: id and time present, one of the twelve codes."""
    return log.where(F.col("channeluserid").isNotNull() & F.col("now_2").isNotNull()
                     & is_any_code(FEATURE_CODES))


def aggregate_features(rows: DataFrame) -> DataFrame:
    """Group feature rows (raw layout) by (event_date, user_id) into the 14 features."""
    keyed = rows.select(F.to_date("now_2").alias("event_date"), user_key().alias("user_id"),
                        "logid", "logdetailid", "now_2",
                        *sorted({f.column for f in FEATURES} - {"now_2"}))
    return keyed.groupBy("event_date", "user_id").agg(*[_feature_aggregate(f) for f in FEATURES])


def user_day_features(log: DataFrame) -> DataFrame:
    """Per account and calendar day with any feature event, the 14 features
    (0 where the account had no rows of an event type that day)."""
    return aggregate_features(feature_rows(log))


def daily_item_spend(log: DataFrame) -> DataFrame:
    """Per account and day: cash and points spent on items and items bought."""
    rows = log.where(is_code(ITEM_BUY) & F.col("channeluserid").isNotNull()
                     & F.col("now_2").isNotNull())
    return (rows.groupBy(F.to_date("now_2").alias("event_date"), user_key().alias("user_id"))
                .agg(F.coalesce(F.sum("usecash"), F.lit(0)).cast("long").alias("cash"),
                     F.coalesce(F.sum("usepoint"), F.lit(0)).cast("long").alias("points"),
                     F.count("itemidx").alias("items")))


def daily_event_count(log: DataFrame, code: tuple[int, int], column: str, name: str) -> DataFrame:
    """Per (event_date, user_id): the non-null count of one column over the
    rows of one event type; only account-days with such rows appear."""
    rows = log.where(is_code(code) & F.col("channeluserid").isNotNull() & F.col("now_2").isNotNull())
    return (rows.groupBy(F.to_date("now_2").alias("event_date"), user_key().alias("user_id"))
                .agg(F.count(column).alias(name)))


def per_type_summaries(log: DataFrame) -> list[DataFrame]:
    """One summary table per feature event type, each keyed by (event_date,
    user_id): the item-buy table with its three features, and one count
    table per other feature."""
    item = daily_item_spend(log).select(
        "event_date", "user_id", F.col("points").alias("buy_item_usepoint"),
        F.col("items").alias("num_buy_itemidx"), F.col("cash").alias("buy_item_usecash"))
    others = [daily_event_count(log, f.code, f.column, f.name) for f in FEATURES if f.code != ITEM_BUY]
    return [item, *others]


def merge_summaries(frames: list[DataFrame], keys=("event_date", "user_id")) -> DataFrame:
    """Full outer join of summary tables on their keys, then zero fill.

    This is the join-chain form of :func:`user_day_features`, which gets the
    same rows from a single grouping; it serves to check that equivalence."""
    keys = list(keys)
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.join(frame, keys, "full")
    values = [c for c in merged.columns if c not in keys]
    return merged.na.fill(0, values).select(*keys, *[f.name for f in FEATURES])
