"""Reading the warehouse tables.

A warehouse root holds one Parquet table per name, ``<root>/<name>.parquet``.
The event log, user table and currency table are read with declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlab.functions.schemas import (
    GAME_LOG_SCHEMA,
    USER_CURRENCY_SCHEMA,
    USER_INFO_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def game_log(spark: SparkSession, root: str) -> DataFrame:
    """The delivered event log, one row per event, with its folder columns."""
    return read_table(spark, root, "game_log", GAME_LOG_SCHEMA)


def user_info(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_info", USER_INFO_SCHEMA)


def user_currency(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_currency", USER_CURRENCY_SCHEMA)


def log_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_codes")


def saved_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "saved_weights")


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings")
