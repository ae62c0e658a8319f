"""Training dense networks on Spark.

Training rows are laid out once in numbered blocks: one row per block, its
vectors joined to one array. Which block a row belongs to, and its place there,
depends on its key alone.

Full-batch training takes one Spark job of one stage per step. Every task adds up
the loss and the gradient of each network over its blocks, which stay in memory,
and hands on a few sums. Sums are joined in pairs that only the block numbers
decide, so the parameters do not depend on how the input was partitioned. Several
networks can learn in the same pass over the data.

Minibatch descent takes a block as a batch. Its steps follow from each other, so
a task takes the parameters, walks through the batches of its turn in order and
hands the new parameters on; it reads no other batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.models.network import Network
from cohortlab.session import ship_package, unique_work_path

ROWS_PER_BLOCK = 500  # few enough for the processor's cache to hold what a network makes of them
BLOCKS_PER_TASK = 1_000
FAN_IN = 64
BATCHES_PER_TURN = 50


@dataclass
class History:
    steps: list[int] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)

    def add(self, step: int, loss: float) -> None:
        self.steps.append(step)
        self.losses.append(loss)

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(zip(self.steps, self.losses)), "step int, loss double")


@dataclass
class Blocks:
    """Training rows in blocks numbered from 0: (block, vectors, labels)."""

    rows: RDD
    count: int


def _joined(df: DataFrame, block: Column, key: str, features: str, label: str) -> DataFrame:
    members = F.array_sort(F.collect_list(F.struct(
        F.col(key).alias("key"), F.col(features).alias("x"), F.col(label).cast("double").alias("y"))))
    return df.groupBy(block.alias("block")).agg(members.alias("rows")).select(
        "block", F.flatten(F.col("rows.x")).alias("x"), F.col("rows.y").alias("y"))


def training_blocks(df: DataFrame, key: str, features: str, label: str,
                    rows_per_block: int = ROWS_PER_BLOCK) -> Blocks:
    """The rows in blocks of about rows_per_block, by a hash of the key.

    All vectors (array<double>) have the same length and no nulls. The blocks are
    kept for the steps that follow, neighbours in the same task."""
    spark = df.sparkSession
    ship_package(spark)
    count = max(1, -(-df.count() // rows_per_block))
    keyed = df.withColumn(key, F.col(key).cast("string"))
    blocks = _joined(keyed, F.pmod(F.xxhash64(key), F.lit(count)).cast("int"), key, features, label)
    tasks = min(count, max(spark.sparkContext.defaultParallelism, count // BLOCKS_PER_TASK))
    run = 1 << max(0, (count // (8 * tasks)).bit_length() - 1)  # whole runs make few sums
    task = F.floor(F.floor(F.col("block") / run) * tasks / -(-count // run)).cast("int")

    def arrays(row) -> tuple[int, np.ndarray, np.ndarray]:
        return row["block"], _narrow(np.array(row["x"]).reshape(len(row["y"]), -1)), np.array(row["y"])

    return Blocks(blocks.repartitionById(tasks, task).rdd.map(arrays).persist(StorageLevel.MEMORY_AND_DISK), count)


def _narrow(x: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds all of them exactly."""
    if np.isfinite(x).all():
        for kind in (np.uint8, np.int16, np.int32):
            if np.iinfo(kind).min <= x.min(initial=0) and x.max(initial=0) <= np.iinfo(kind).max and (x == np.rint(x)).all():
                return x.astype(kind)
    return x


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number, vectors and labels of every block."""
    for batch in batches:
        for block, x, y in zip(*(batch.column(name) for name in ("block", "x", "y"))):
            labels = y.values.to_numpy()
            yield block.as_py(), x.values.to_numpy().reshape(len(labels), -1), labels


def _added(sums: Iterable[tuple[tuple[int, int], np.ndarray]]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Sums by (level, place), a block's level being 0. Places 2n and 2n + 1 join to
    place n of the next level, whichever comes first."""
    held = {}
    for (level, place), values in sums:
        while (level, place ^ 1) in held:
            values = values + held.pop((level, place ^ 1))
            level, place = level + 1, place // 2
        held[level, place] = values
    yield from held.items()


def block_sum(blocks: Blocks, measure: Callable[[np.ndarray, np.ndarray], np.ndarray],
              fan_in: int = FAN_IN) -> np.ndarray:
    """The sum of measure(vectors, labels) over all blocks, in an order that only
    their numbers decide; empty without rows. The sums of more than fan_in tasks
    are first brought together by fewer tasks."""
    sums = blocks.rows.mapPartitions(lambda rows: _added(
        ((0, block), np.asarray(measure(x.astype(float), y), dtype=float)) for block, x, y in rows))
    tasks, count = blocks.rows.getNumPartitions(), blocks.count
    while tasks > fan_in:
        tasks = -(-tasks // fan_in)
        sums = sums.partitionBy(tasks, lambda at, tasks=tasks: (at[1] << at[0]) * tasks // count).mapPartitions(_added)
    found = sorted(_added(sums.collect()), key=lambda item: item[0][1] << item[0][0])
    return sum(values for _, values in found) if found else np.empty(0)


def _loss_and_gradient(network: Network, x: np.ndarray, y: np.ndarray, loss: str) -> np.ndarray:
    total, gradient = (network.log_loss_grad(x, y) if loss == "log_loss"
                       else network.cross_entropy_grad(x, y.astype(int)))
    return np.concatenate([[total], gradient])


def _mean_gradients(blocks: Blocks, networks: Sequence[Network], loss: str) -> list[np.ndarray]:
    """Mean loss, then mean gradient, of each network, from one pass over the rows."""
    sums = block_sum(blocks, lambda x, y: np.concatenate(
        [[len(y)], *(_loss_and_gradient(network, x, y, loss) for network in networks)]))
    if not len(sums):
        raise ValueError("no training rows")
    return np.split(sums[1:] / sums[0], np.cumsum([1 + network.n_params for network in networks])[:-1])


def fit_adam(blocks: Blocks, networks: Sequence[Network], steps: int, learning_rate: float = 0.01,
             loss: str = "log_loss", beta1: float = 0.9, beta2: float = 0.999,
             epsilon: float = 1e-8, l2: float = 0.0, single: bool = False) -> list[tuple[Network, History]]:
    """Full-batch Adam on the mean loss, plus ``l2 / 2`` times the squared
    weights (not biases) when ``l2`` is set. Each network learns by itself; a
    history holds its mean loss over all rows before each step, for steps
    1..steps.

    With ``single``, the hidden layers of a block are computed in single precision,
    which takes about half the time; sums over blocks and parameters stay doubles."""
    networks = list(networks)
    histories = [History() for _ in networks]
    means = [np.zeros(network.n_params) for network in networks]
    squares = [np.zeros(network.n_params) for network in networks]
    kind = np.float32 if single else float
    for t in range(1, steps + 1):
        used = [network.with_flat(network.flat().astype(kind)) for network in networks]
        for k, found in enumerate(_mean_gradients(blocks, used, loss)):
            histories[k].add(t, float(found[0]))
            theta = networks[k].flat()
            g = found[1:] + l2 * theta * networks[k].is_weight() if l2 else found[1:]
            means[k] = beta1 * means[k] + (1 - beta1) * g
            squares[k] = beta2 * squares[k] + (1 - beta2) * g * g
            step = means[k] / (1 - beta1 ** t) / (np.sqrt(squares[k] / (1 - beta2 ** t)) + epsilon)
            networks[k] = networks[k].with_flat(theta - learning_rate * step)
    return list(zip(networks, histories))


def mean_loss(blocks: Blocks, networks: Sequence[Network], loss: str = "log_loss") -> list[float]:
    """Mean loss of each network over all rows."""
    return [float(found[0]) for found in _mean_gradients(blocks, networks, loss)]


def accuracies(blocks: Blocks, networks: Sequence[Network], threshold: float = 0.5) -> list[float | None]:
    """Share of rows whose decision (1 if the probability exceeds the threshold)
    equals the label, for each network; None without rows."""
    sums = block_sum(blocks, lambda x, y: np.array(
        [len(y), *(np.sum((network.predict(x)[:, 0] > threshold) == (y == 1)) for network in networks)]))
    return [float(right / sums[0]) for right in sums[1:]] if len(sums) else [None] * len(networks)


def feature_scaler(blocks: Blocks) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation (1 where constant) of every feature."""
    sums = block_sum(blocks, lambda x, y: np.concatenate([[len(x)], x.sum(axis=0)]))
    if not len(sums):
        raise ValueError("no training rows")
    mean = sums[1:] / sums[0]
    spread = np.sqrt(block_sum(blocks, lambda x, y: ((x - mean) ** 2).sum(axis=0)) / sums[0])
    return mean, np.where(spread > 1e-12, spread, 1.0)


def fit_minibatch_sgd(df: DataFrame, network: Network, steps: int, learning_rate: float,
                      n_batches: int, key: str = "key", features: str = "x", label: str = "y",
                      batch: str = "batch", loss: str = "cross_entropy", record_every: int = 100,
                      batches_per_turn: int = BATCHES_PER_TURN) -> tuple[Network, History]:
    """Plain gradient descent: step s takes the batch s mod n_batches and its mean
    loss. A batch without rows makes no step.

    The batches that the steps need are written once, the batches of a turn in a
    folder of their own. The history holds the loss of the first step and of
    every record_every-th, or of the last one before it that had rows."""
    spark = df.sparkSession
    ship_package(spark)
    path = unique_work_path(spark, "batches")
    blocks = _joined(df.where(F.col(batch) < steps), F.col(batch).cast("int"), key, features, label)
    turn = F.floor(F.col("block") / batches_per_turn).cast("int")
    blocks.withColumn("turn", turn).repartition("turn").write.partitionBy("turn").parquet(path)
    stored = spark.read.schema("block int, x array<double>, y array<double>, turn int").parquet(path)
    theta, losses = network.flat(), {}
    rounds = max(1, batches_per_turn // n_batches)  # few batches are gone through several times in a turn
    for first in range(0, steps, rounds * n_batches):
        for turn in range(-(-min(n_batches, steps - first) // batches_per_turn)):

            def descend(batches: Iterator[pa.RecordBatch], theta: np.ndarray = theta,
                        first: int = first) -> Iterator[pa.RecordBatch]:
                held, taken, losses = [*_matrices(batches)], [], []
                for cycle in range(first, min(steps, first + rounds * n_batches), n_batches):
                    for block, x, y in held:
                        if cycle + block < steps:
                            found = _loss_and_gradient(network.with_flat(theta), x, y, loss) / len(y)
                            theta = theta - learning_rate * found[1:]
                            taken.append(cycle + block + 1)
                            losses.append(found[0])
                yield pa.record_batch([pa.array([theta.tobytes()]), pa.array([taken], pa.list_(pa.int32())),
                                       pa.array([losses], pa.list_(pa.float64()))], ["theta", "steps", "losses"])

            for done in (stored.where(F.col("turn") == turn).coalesce(1).sortWithinPartitions("block")
                         .mapInArrow(descend, "theta binary, steps array<int>, losses array<double>").collect()):
                theta = np.frombuffer(done["theta"])
                losses.update(zip(done["steps"], done["losses"]))
    history = History()
    for step in sorted({1, *range(record_every, steps + 1, record_every)}):
        taken = [s for s in range(max(1, step - n_batches + 1), step + 1) if s in losses]
        if taken:
            history.add(step, losses[taken[-1]])
    return network.with_flat(theta), history
