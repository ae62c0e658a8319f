"""Evaluation metrics as one-row aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import clip_probability

EPS = 1e-15


def accuracy(scored: DataFrame, prediction: str, label: str) -> DataFrame:
    """n, correct, accuracy over rows with a prediction and a label."""
    compared = F.col(prediction).isNotNull() & F.col(label).isNotNull()
    agg = scored.agg(F.count(F.when(compared, 1)).alias("n"),
                     F.count(F.when(compared & (F.col(prediction) == F.col(label)), 1)).alias("correct"))
    return agg.withColumn("accuracy", F.when(F.col("n") > 0, F.col("correct") / F.col("n")))


def binary_log_loss(scored: DataFrame, probability: str, label: str) -> DataFrame:
    """n and mean clipped log loss of a positive-class probability."""
    q = clip_probability(F.col(probability), EPS)
    y = F.col(label).cast("double")
    term = -(y * F.log(q) + (1 - y) * F.log(1 - q))
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(term).alias("log_loss"))


def cross_entropy(scored: DataFrame, probabilities: str, label: str, k: int = 10) -> DataFrame:
    """n and mean -ln p[label] over rows with probabilities and a label in 0..k-1."""
    valid = (F.col(probabilities).isNotNull() & F.col(label).isNotNull()
             & (F.col(label) >= 0) & (F.col(label) < k))
    picked = scored.select(valid.alias("_valid"),
                           F.when(valid, F.element_at(F.col(probabilities), F.col(label) + 1)).alias("_p"))
    q = clip_probability(F.col("_p"), EPS)
    return picked.agg(F.count(F.when(F.col("_valid"), 1)).alias("n"),
                      F.avg(F.when(F.col("_valid"), -F.log(q))).alias("cross_entropy"))


def held_out_report(scored: DataFrame, prediction: str, label: str, own_probability: Column) -> DataFrame:
    """n, accuracy, log_loss and majority_share of scored rows in one pass.
    own_probability is what the model gave to the row's own label; without
    rows, n is 0 and the rest null."""
    per_label = scored.groupBy(label).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(prediction) == F.col(label)).alias("right"),
        F.sum(-F.log(clip_probability(own_probability, EPS))).alias("loss"))
    n = F.sum("rows")
    return per_label.agg(F.coalesce(n, F.lit(0)).cast("long").alias("n"),
                         (F.sum("right") / n).alias("accuracy"), (F.sum("loss") / n).alias("log_loss"),
                         (F.max("rows") / n).alias("majority_share"))
