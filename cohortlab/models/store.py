"""Saving and loading trained networks with their input definition.

A model folder holds ``params`` (Parquet rows layer, kind, i, j, value, in
the network's own input space), ``meta`` (JSON: sizes, activations, feature
order or code vocabulary, input standardization) and optional ``history``
and ``metrics`` tables. Everything is written through Spark, so the folder
may live on any shared file system.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortlab.models.network import Network, network_from_rows
from cohortlab.sources import fs

PARAM_SCHEMA = "layer int, kind string, i int, j int, value double"


def _raw_rows(network: Network) -> list[tuple]:
    rows = []
    for l, (w, b) in enumerate(zip(network.weights, network.biases)):
        for i in range(w.shape[0]):
            for j in range(w.shape[1]):
                rows.append((l, "weight", i, j, float(w[i, j])))
        for j in range(b.shape[0]):
            rows.append((l, "bias", None, j, float(b[j])))
    return rows


def save_model(spark: SparkSession, network: Network, path: str, meta: dict) -> None:
    spark.createDataFrame(_raw_rows(network), PARAM_SCHEMA).coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/params")
    full = {
        **meta,
        "sizes": network.sizes,
        "hidden": network.hidden,
        "output": network.output,
        "shift": None if network.shift is None else [float(v) for v in network.shift],
        "scale": None if network.scale is None else [float(v) for v in network.scale],
    }
    spark.createDataFrame([(json.dumps(full),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/meta")


def save_table(df: DataFrame, path: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")


def model_exists(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, f"{path}/meta") and fs.exists(spark, f"{path}/params")


def load_model(spark: SparkSession, path: str) -> Network:
    meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/params")
            .select("layer", "kind", "i", "j", "value").collect()]
    net = network_from_rows(rows, meta["hidden"], meta["output"])
    if meta.get("shift") is not None:
        net.shift = np.array(meta["shift"], dtype=float)
        net.scale = np.array(meta["scale"], dtype=float)
    net.meta = meta
    return net
