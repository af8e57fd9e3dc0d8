"""Spark session set-up and the shared scratch folder for checkpoints and landed tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Session settings every job relies on: adaptive execution (runtime re-planning, skew-join
#: splitting, partition coalescing), UTC timestamps and ANSI casts that fail instead of
#: silently producing NULL.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "docfold", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults, overridable through ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach (HDFS, S3, ...).  Only a
    local-mode session, whose executors share the driver's disk, may get a fresh folder made
    here when the setting is absent.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="docfold-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path below the shared checkpoint folder, for tables a job lands."""
    root = checkpoint_root(spark)
    return "/".join([root, "docfold", *parts, uuid.uuid4().hex])


@contextmanager
def small_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffle about ``rows`` rows in partitions of at most a million or so while the context is open.

    Rows of ids compress to a few bytes each, so partitions planned by their size in bytes would hold
    far more rows than a task has memory for.
    """
    wanted = {"spark.sql.shuffle.partitions": max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // 1_000_000),
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a Parquet table below the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor does not recompute earlier stages) and pins the
    result, so later passes over it see exactly the same rows and partitions.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)
