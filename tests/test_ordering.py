"""Positions and top-k lists equal their single-machine definitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetcare.operators.ordering import number_rows, top_rows_with_parent


def test_number_rows_is_a_dense_total_order(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 1000)
    got = number_rows(df, [F.col("k").desc(), F.col("id").asc()])
    want = df.withColumn("position", F.row_number().over(Window.orderBy(F.col("k").desc(), F.col("id").asc())))
    assert sorted(got.select("id", "position").collect()) == sorted(want.select("id", "position").collect())


def test_top_rows_with_parent_skips_orphans(spark):
    # The 90 newest rows name parents that do not exist, so the list starts far down.
    rows = spark.range(0, 100, numPartitions=4).select(
        F.col("id"), F.when(F.col("id") >= 10, F.col("id") + 1000).otherwise(F.col("id") % 3).alias("pid"))
    parents = spark.range(0, 3).select(F.col("id").alias("pid"), (F.col("id") * 10).alias("label"))
    order = [F.col("id").desc()]
    got = top_rows_with_parent(rows, parents, "pid", order, 5)
    assert [r["id"] for r in got.orderBy("position").collect()] == [9, 8, 7, 6, 5]
    few = top_rows_with_parent(rows.where("id >= 8"), parents, "pid", order, 5)
    assert [r["id"] for r in few.orderBy("position").collect()] == [9, 8]
