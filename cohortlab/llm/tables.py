"""Reading inputs, shared intermediate tables and files for the tasks."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.session import ship_package, unique_work_path

Batches = Iterator[pa.RecordBatch]
ROW = "_row"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared working folder and read back:
    later steps neither recompute them nor depend on any executor's disk."""
    spark = df.sparkSession
    path = unique_work_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the rows has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str = ROW) -> DataFrame:
    """The same rows, written once with a number of their own in a new column:
    it tells rows apart whose ids are null or repeated."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()), "numbered")


def with_group(rows: DataFrame, key: str, by: str, *measures: Column) -> DataFrame:
    """Every row with measures of the group of rows that share its key (not null).

    A group may hold a third of all rows: they are joined in up to 64 parts,
    dealt by a second column, and the measures are repeated for these alone."""
    dealt = rows.withColumn("part", F.expr(f"int(pmod(xxhash64({by}), 64))"))
    groups = dealt.groupBy(key).agg(*measures, F.expr("bit_or(shiftleft(1L, part))").alias("parts"))
    parts = F.explode(F.expr("filter(sequence(0, 63), part -> getbit(parts, part) = 1)"))
    return dealt.join(groups.withColumn("part", parts).drop("parts"), [key, "part"]).drop("part")


def with_column(df: DataFrame, name: str, kind: str) -> StructType:
    """The schema of the rows with one more column at the end."""
    return StructType([*df.schema.fields, *StructType.fromDDL(f"`{name}` {kind}").fields])


def map_batches(df: DataFrame, step: Callable[[Batches], Batches],
                schema: str | StructType) -> DataFrame:
    """mapInArrow, with this package shipped to the workers first."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def share_file(spark: SparkSession, prefix: str, write: Callable[[str], None]) -> str:
    """Have write(path) make a file and hand it to every executor, late ones
    included; the returned name finds it there through SparkFiles.get."""
    name = f"{prefix}-{uuid.uuid4().hex[:12]}"
    path = os.path.realpath(os.path.join(tempfile.mkdtemp(prefix="shared-file-"), name))
    write(path)
    spark.sparkContext.addFile(path)
    return name


def slices(batches: Batches, column: str, most_bytes: int = 1 << 22) -> Batches:
    """The batches cut so that a text column holds about most_bytes at a time,
    or a list column as many elements; a longer value stands alone."""
    for batch in batches:
        start = size = 0
        values = batch.column(column)
        measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        lengths = measure(values).fill_null(0).to_numpy(zero_copy_only=False)
        for i, n in enumerate(lengths):
            if size and size + n > most_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)


def runs(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Whole groups of rows with equal keys from batches sorted by key, several
    groups to a table; a group may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            changed = last if last else 0
            if held and held[-1].column(key)[-1].as_py() != keys[0]:
                yield pa.Table.from_batches(held)
                held = []
            if changed:
                yield pa.Table.from_batches([*held, batch.slice(0, changed)])
                held = []
            batch = batch.slice(changed)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold of a repeatable split by id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold
