"""Where jobs write what they produce.

Snapshots and exports go to a fresh folder per run, never over a table being read.
By default that folder sits in the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), which every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make reliable checkpoints possible: use `spark.checkpoint.dir` when the context has
    no folder yet.  Only a local session without one gets a private temporary folder; a
    cluster must name a shared folder, since executors cannot reach a machine-local one."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        context.setCheckpointDir(configured)
    elif context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetcare-checkpoints-"))
    else:
        raise RuntimeError("Set spark.checkpoint.dir to a folder every executor can reach")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or the context's checkpoint folder)."""
    ensure_checkpoint_dir(spark)
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, label: str, output: str | None = None) -> str:
    """A new, unused folder for one run's outputs."""
    base = output or os.path.join(shared_root(spark), "fleetcare-runs")
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def write_parquet(df: DataFrame, path: str) -> str:
    """Write a table snapshot (error if the path exists: snapshots are never overwritten)."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a snapshot and return it read back, which also cuts the plan's lineage."""
    spark = df.sparkSession
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)
