"""Scoring tables with model parameters.

Linear and softmax scores are built-in array expressions, evaluated inside
Spark. Deeper networks are scored with NumPy on Arrow batches inside each
task, with the (small, bounded) parameters shipped once per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.models.network import Network, network_from_rows
from cohortlab.models.prepare import valid_vector
from cohortlab.session import ship_package

# Parameter tables larger than this are not models this library brings to
# the driver.
MAX_PARAMETER_ROWS = 1_000_000


def model_rows(weights: DataFrame, model_name: str) -> list[tuple]:
    """The parameter rows of one model from a weights table, checked to be of
    bounded size before they are brought to the driver."""
    rows = weights.where(F.col("model_name") == model_name).select("layer", "kind", "i", "j", "value")
    if rows.limit(MAX_PARAMETER_ROWS + 1).count() > MAX_PARAMETER_ROWS:
        raise ValueError(f"model {model_name} has more than {MAX_PARAMETER_ROWS} parameters")
    return [tuple(r) for r in rows.collect()]


def load_network(weights: DataFrame, model_name: str, hidden: str = "sigmoid",
                 output: str = "sigmoid") -> Network:
    return network_from_rows(model_rows(weights, model_name), hidden, output)


def _double_array_sql(values) -> str:
    return "array(" + ", ".join(f"{float(v)!r}D" for v in values) + ")"


def linear_scores(vectors: str | Column, weight: np.ndarray, bias: np.ndarray) -> Column:
    """x . W + b as array<double>; null for a null vector, a null element or
    the wrong length. The parameters enter as one literal (a list of weight
    columns), so the expression stays compact whatever the class count."""
    vec = F.col(vectors) if isinstance(vectors, str) else vectors
    xs = F.transform(vec, lambda x: x.cast("double"))
    columns = F.expr("array(" + ", ".join(_double_array_sql(weight[:, j])
                                          for j in range(weight.shape[1])) + ")")
    offsets = F.expr(_double_array_sql(bias))
    entries = F.transform(
        columns,
        lambda w, j: F.aggregate(F.zip_with(xs, w, lambda x, c: x * c), F.lit(0.0),
                                 lambda a, v: a + v) + offsets[j])
    return F.when(valid_vector(vec, weight.shape[0]), entries)


def with_softmax(df: DataFrame, scores: str, out: str) -> DataFrame:
    """Adds ``out``: exp(s_j - max s) / sum_k exp(s_k - max s), null when the
    scores are null. Computed in steps so each array is evaluated once."""
    shifted = df.withColumn("_top", F.array_max(scores)).withColumn(
        "_e", F.transform(scores, lambda x: F.exp(x - F.col("_top"))))
    summed = shifted.withColumn("_total", F.aggregate("_e", F.lit(0.0), lambda a, v: a + v))
    return summed.withColumn(out, F.transform("_e", lambda x: x / F.col("_total"))).drop(
        "_top", "_e", "_total")


def argmax(probabilities: str | Column) -> Column:
    """Index of the largest entry, the lowest index among ties."""
    p = F.col(probabilities) if isinstance(probabilities, str) else probabilities
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def score_network(df: DataFrame, network: Network, features: str, keep: Sequence[str],
                  keep_types: str, out: str = "probability") -> DataFrame:
    """Apply a network to an array<double> column in every task, one Arrow
    batch at a time. A sigmoid network yields ``out`` as a double (the
    positive-class probability); any other output yields array<double>. A vector
    that is null, has another length or holds a null or NaN gives null."""
    ship_package(df.sparkSession)
    single = network.output == "sigmoid" and network.weights[-1].shape[1] == 1
    schema = ", ".join([*filter(None, [keep_types]), f"{out} {'double' if single else 'array<double>'}"])
    width = network.sizes[0]
    vector = F.col(features).cast("array<double>")
    usable = valid_vector(features, width) & ~F.exists(vector, F.isnan)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(batch.num_columns - 1)
            scores = network.predict(vectors.flatten().to_numpy().reshape(-1, width))
            found = pa.array(scores[:, 0]) if single else pa.FixedSizeListArray.from_arrays(
                scores.ravel(), scores.shape[1]).cast(pa.list_(pa.float64()))
            place = pc.cumulative_sum(vectors.is_valid().cast(pa.int64()))
            place = pc.if_else(vectors.is_valid(), pc.subtract(place, 1), None)
            yield pa.record_batch([*batch.columns[:-1], found.take(place)], [*batch.schema.names[:-1], out])

    return df.select(*keep, F.when(usable, vector).alias("_vector")).mapInArrow(apply, schema)


def threshold(probability: str | Column, t: float = 0.5) -> Column:
    """1 when the probability is strictly above ``t``, else 0."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.when(p.isNotNull(), (p > F.lit(t)).cast("int"))
