"""Hourly event-log folders: scanning a day range and ingesting it.

The log is delivered as one folder per day and hour. Two layouts are read:
``hive`` (``<root>/dt=yyyy-MM-dd/hh=HH/*.parquet``, Spark's partitioned
layout, whose folder columns come from the paths) and ``plain``
(``<root>/yyyy-MM-dd/HH/*.parquet``, folder columns parsed from the file
path). Files are read with a declared schema, so a folder whose files lack
a payload column reads it as null.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.schemas import GAME_LOG_COLUMNS, GAME_LOG_SCHEMA, LOG_CONTENT_SCHEMA
from cohortlab.sources import fs
from cohortlab.sources.dates import day_list
from cohortlab.sources.sinks import replace_days, write_partitioned


class MissingHoursError(RuntimeError):
    """Raised by a strict scan when folder hours of the range hold no data."""

    def __init__(self, hours: list[tuple[str, str]]):
        self.hours = hours
        shown = ", ".join(f"{d} {h}" for d, h in hours)
        super().__init__(f"{len(hours)} folder hour(s) hold no data: {shown}")


@dataclass
class HourlyScan:
    frame: DataFrame
    absent_hours: list[tuple[str, str]] = field(default_factory=list)


def hour_folder(root: str, day: str, hour: str, layout: str = "hive") -> str:
    root = root.rstrip("/")
    if layout == "hive":
        return f"{root}/dt={day}/hh={hour}"
    if layout == "plain":
        return f"{root}/{day}/{hour}"
    raise ValueError(f"unknown layout {layout}")


def _hours(first: str | dt.date, last: str | dt.date) -> list[tuple[str, str]]:
    return [(d, f"{h:02d}") for d in day_list(first, last) for h in range(24)]


def _folders_with_files(spark: SparkSession, root: str, days: list[str],
                        layout: str) -> set[tuple[str, str]]:
    """(day, hour) folders holding at least one data file, from one listing
    per day folder."""
    found = set()
    for day in days:
        day_dir = f"{root.rstrip('/')}/dt={day}" if layout == "hive" else f"{root.rstrip('/')}/{day}"
        for name, is_dir in fs.list_children(spark, day_dir):
            if not is_dir:
                continue
            hour = name.split("=", 1)[1] if layout == "hive" and "=" in name else name
            if fs.has_data_files(spark, f"{day_dir}/{name}"):
                found.add((day, hour))
    return found


def _content_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in ("dt", "hh")])


def scan_hourly_logs(spark: SparkSession, root: str, first_day: str | dt.date,
                     last_day: str | dt.date, mode: str = "strict", layout: str = "hive",
                     schema: T.StructType = GAME_LOG_SCHEMA,
                     ignore_corrupt: bool = False) -> HourlyScan:
    """Read every hour folder of the folder-day range [first_day, last_day].

    The folder decides membership, not the event time. ``strict`` raises
    :class:`MissingHoursError` naming every hour of the range that holds no
    rows; ``tolerant`` reads what exists and reports those hours. Unreadable
    files raise unless ``ignore_corrupt`` is set, in which case they are
    skipped.
    """
    if mode not in ("strict", "tolerant"):
        raise ValueError("mode is 'strict' or 'tolerant'")
    days = day_list(first_day, last_day)
    expected = _hours(first_day, last_day)
    with_files = _folders_with_files(spark, root, days, layout)
    paths = [hour_folder(root, d, h, layout) for d, h in expected if (d, h) in with_files]
    if mode == "strict" and len(paths) < len(expected):
        raise MissingHoursError([x for x in expected if x not in with_files])
    content = _content_schema(schema)
    if not paths:
        return HourlyScan(spark.createDataFrame([], schema), expected)
    if layout == "hive":
        full = T.StructType(content.fields + [T.StructField("dt", T.StringType()),
                                              T.StructField("hh", T.StringType())])
        frame = (spark.read.schema(full).option("basePath", root)
                      .option("ignoreCorruptFiles", str(ignore_corrupt).lower()).parquet(*paths))
    else:
        raw = (spark.read.schema(content).option("ignoreCorruptFiles", str(ignore_corrupt).lower())
                    .parquet(*paths))
        path = F.col("_metadata.file_path")
        frame = raw.select(*content.fieldNames(),
                           F.regexp_extract(path, r"/(\d{4}-\d{2}-\d{2})/\d{2}/[^/]*$", 1).alias("dt"),
                           F.regexp_extract(path, r"/\d{4}-\d{2}-\d{2}/(\d{2})/[^/]*$", 1).alias("hh"))
    frame = frame.select(*[c for c in GAME_LOG_COLUMNS if c in frame.columns])
    # Folders whose files hold no rows count as absent too; the check reads
    # only the folder columns (row counts from the file footers).
    with_rows = {(r["dt"], r["hh"]) for r in frame.select("dt", "hh").distinct().collect()}
    absent = [x for x in expected if x not in with_rows]
    if mode == "strict" and absent:
        raise MissingHoursError(absent)
    return HourlyScan(frame, absent)


@dataclass
class IngestReport:
    days_written: list[str]
    days_skipped: list[str]
    empty_hours: list[tuple[str, str]]


INGESTED_SCHEMA = T.StructType(GAME_LOG_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


def _hour_files(spark: SparkSession, source_root: str, day: str, layout: str) -> str:
    """Names, sizes and times of the files delivered for a folder day."""
    folder = f"{source_root}/dt={day}" if layout == "hive" else f"{source_root}/{day}"
    return ";".join(fs.file_marks(spark, folder))


def _loaded_from(spark: SparkSession, table: str) -> dict[str, str]:
    """Per folder day in the table, the files that it was built from."""
    marks = f"{table}-sources"
    if not fs.list_children(spark, marks):
        return {}
    return {r["dt"]: r["files"] for r in spark.read.schema("files string, dt string").parquet(marks).collect()}


def ingest_hourly_logs(spark: SparkSession, source_root: str, table: str,
                       first_day: str | dt.date, last_day: str | dt.date,
                       layout: str = "hive", days_per_job: int = 7,
                       resume: bool = True) -> IngestReport:
    """Load the hour folders of a folder-day range into one Parquet table
    partitioned by folder day, adding event_date (the date of now_2).

    Each group of ``days_per_job`` days is one job whose commit replaces
    exactly its days' partitions, so reading a range again leaves every row
    once. The files that each day was built from are noted beside the table.
    With ``resume``, days whose files are unchanged are skipped: a stopped load
    continues, and hours that arrive later are loaded with their day. Hours holding no
    rows are reported, not an error. Rows stay in their delivery day.
    """
    days = day_list(first_day, last_day)
    loaded = _loaded_from(spark, table) if resume else {}
    files = {d: _hour_files(spark, source_root, d, layout) for d in days}
    todo = [d for d in days if loaded.get(d) != files[d]]
    empty: list[tuple[str, str]] = []
    for start in range(0, len(todo), days_per_job):
        group = todo[start:start + days_per_job]
        scan = scan_hourly_logs(spark, source_root, group[0], group[-1], "tolerant", layout)
        empty.extend(h for h in scan.absent_hours if h[0] in group)
        rows = scan.frame.where(F.col("dt").isin(group)).withColumn("event_date", F.to_date("now_2"))
        replace_days(rows, table, "dt", group)
        write_partitioned(spark.createDataFrame([(files[d], d) for d in group], "files string, dt string"),
                          f"{table}-sources", ["dt"])
    return IngestReport(todo, [d for d in days if d not in todo], empty)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested table with the log's columns in their declared order."""
    df = spark.read.schema(INGESTED_SCHEMA).parquet(table)
    return df.select(*INGESTED_SCHEMA.fieldNames())
