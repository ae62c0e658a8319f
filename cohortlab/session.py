"""Session helpers: recommended settings and the shared working folder.

Jobs that must cut lineage or keep artifacts between runs (saved models,
stream checkpoints, backfill outputs) use the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local-mode session without it gets a fresh folder under the
system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "gzip",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortlab",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir``.

    When the setting is absent on a local-mode session, a new folder is made
    under the temporary directory and registered as the checkpoint folder.
    On a cluster the setting is required, since executors must see it.
    """
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="cohortlab-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder."""
    base = shared_dir(spark).rstrip("/")
    return "/".join([base, *parts])


def unique_work_path(spark: SparkSession, prefix: str) -> str:
    """A fresh, never used path under the shared working folder."""
    return work_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files``
    would: zip it once per application and add it to the context."""
    import zipfile
    from pathlib import Path

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="cohortlab-pyfiles-")) / "cohortlab.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in pkg.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, Path("cohortlab") / path.relative_to(pkg))
    spark.sparkContext.addPyFile(str(target))
    _SHIPPED.add(app)
