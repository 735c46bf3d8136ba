"""Numbering rows in a total order without funnelling them through one task.

A global `row_number()` window moves every row into a single partition.  Instead the
rows are range-partitioned and sorted by Spark, each partition's size is counted, and
each row's position is its partition's offset plus its index inside the partition.
Only one row per partition ever reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based BIGINT `name` following `order`, which must be a total order."""
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    # Freeze the sorted partitions so the counts and the rows come from the same run.
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition: a bounded side, safe to broadcast.
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    position = (F.col("_offset") + (F.col("_row") - F.col("_first")) + 1).cast("long")
    return numbered.withColumn(name, position).drop("_part", "_row", "_offset", "_first")


def top_rows(df: DataFrame, order: list[Column], limit: int, name: str = "position") -> DataFrame:
    """The first `limit` rows in `order` with 1-based INT positions.

    `orderBy().limit()` plans as a per-partition top-k followed by one merge of at most
    `limit` rows per partition, so only the small result is numbered in one task.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_rows_with_parent(rows: DataFrame, parents: DataFrame, key: str, order: list[Column], limit: int,
                         name: str = "position") -> DataFrame:
    """The first `limit` rows in `order` among those whose `key` names a row of `parents`,
    joined to the parent's columns, with 1-based INT positions.

    rows has a unique `id`.  Only ids, keys and sort columns of the whole table are read to
    pick the rows; the other columns are fetched for the picked ones.
    """
    picked = rows.join(parents.select(key), key, "left_semi").orderBy(*order).limit(limit).select("id")
    return top_rows(rows.join(picked, "id", "left_semi").join(parents, key), order, limit, name)


def running_totals(df: DataFrame, keys: list[str], order: list[Column], totals: dict[str, str]) -> DataFrame:
    """Add running sums per key in `order` (ties not allowed), including the current row.

    totals: output column by summed column.  Rows are range-partitioned, and a partition starts
    from what the key's earlier partitions hold, so a key with most rows is spread over many tasks.
    """
    tagged = df.orderBy(*keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sums = tagged.groupBy(*keys, "_part").agg(*(F.sum(column).alias(f"_{column}") for column in totals))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, "_part", *(F.coalesce(F.sum(f"_{column}").over(earlier), F.lit(0)).alias(f"_{column}") for column in totals))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return tagged.join(before, [*keys, "_part"]).withColumns({
        out: F.col(f"_{column}") + F.sum(column).over(inside) for column, out in totals.items()}).drop(
        "_part", *(f"_{column}" for column in totals))
