"""Typed scans of the fleet tables.

Tables live as Parquet under one folder, one `<name>.parquet` per table.  Each is read
with its declared schema so a drifting file fails loudly instead of being re-typed, and
so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.schema import TABLES
from fleetcare.session import use_utc
from fleetcare.sources.storage import ensure_checkpoint_dir


def table_path(source: str, name: str) -> str:
    return os.path.join(source, f"{name}.parquet")


def load_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table from `source` with its declared schema."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(source, name))


def load_tables(spark: SparkSession, source: str, *names: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, source, name) for name in names}


def load_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    num_partitions: int = 64) -> DataFrame:
    """Read one table from a relational store, split into ranges of its `id` column.

    Bounds come from the store itself, so each executor reads one id range in parallel;
    columns are then cast to the declared schema.
    """
    use_utc(spark)
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) b",
                              properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        raw = spark.read.jdbc(url, name, properties=properties)
    else:
        raw = spark.read.jdbc(url, name, column="id", lowerBound=int(bounds["lo"]),
                              upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                              properties=properties)
    schema = TABLES[name]
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
