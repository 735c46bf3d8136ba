"""Bringing tables of the older layout up to date, and loading starter rows idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcare.session import as_clock

# Columns added after the first layout, with the default an older row takes.
LATER_COLUMNS = {
    "users": [("email", T.StringType(), None), ("status", T.StringType(), "active")],
    "equipment": [("operating_hours", T.DoubleType(), 0.0)],
    "predictions": [("created_by", T.StringType(), None)],
    "maintenance_logs": [("created_by", T.StringType(), None)],
}

# Starter staff account: staff_id, full_name, email, role, status.
SEED_USERS = [("fleet-owner", "Fleet Owner", None, "admin", "active")]
# Starter assets: name, equipment_type, category, location, installed_date.
SEED_EQUIPMENT = [
    ("Turning station", "lathe", "Machining", "Hall 1", "2023-09-01"),
    ("Cooling unit, server room", "ac", "Climate", "Basement", "2023-09-01"),
    ("Well pump", "water-pump", "Water supply", "Yard", "2023-09-01"),
]


def upgrade_schema(df: DataFrame, name: str) -> DataFrame:
    """Add any later column the table lacks, with its default; present columns keep their values."""
    missing = {col: F.lit(default).cast(dtype) for col, dtype, default in LATER_COLUMNS.get(name, [])
               if col not in df.columns}
    return df.withColumns(missing) if missing else df


def remap_legacy_roles(users: DataFrame) -> DataFrame:
    """The legacy role 'staff' becomes 'maintenance_staff' (exact match only)."""
    return users.withColumn("role", F.when(F.col("role") == "staff", "maintenance_staff").otherwise(F.col("role")))


def seed_users_frame(spark: SparkSession, seeds=SEED_USERS) -> DataFrame:
    schema = "staff_id string, full_name string, email string, role string, status string"
    return spark.createDataFrame(list(seeds), schema).withColumn("_order", F.monotonically_increasing_id())


def seed_equipment_frame(spark: SparkSession, seeds=SEED_EQUIPMENT) -> DataFrame:
    schema = "name string, equipment_type string, category string, location string, installed_date string"
    rows = spark.createDataFrame(list(seeds), schema).withColumn("_order", F.monotonically_increasing_id())
    return rows.withColumn("installed_date", F.to_date("installed_date"))


def seed_if_absent(users: DataFrame, equipment: DataFrame, seed_users: DataFrame, seed_equipment: DataFrame,
                   as_of=None) -> tuple[DataFrame, DataFrame]:
    """Rows to insert: seed staff whose staff id (ignoring case) is absent, and seed assets
    only when the register is empty.  New ids follow the current maximum."""
    clock = as_clock(as_of)
    taken = users.select(F.lower("staff_id").alias("_key"))
    new_users = seed_users.join(taken, F.lower(seed_users["staff_id"]) == taken["_key"], "left_anti")
    user_base = F.coalesce(users.agg(F.max("id")).scalar(), F.lit(0))
    # Seed sets are a handful of fixed rows, so numbering them in one task is fine.
    new_users = new_users.select((user_base + F.dense_rank().over(Window.orderBy("_order"))).alias("id"),
        "staff_id", "full_name", "email", "role", "status", clock.now().alias("created_at"))
    empty = equipment.agg(F.count(F.lit(1))).scalar() == 0
    asset_base = F.coalesce(equipment.agg(F.max("id")).scalar(), F.lit(0))
    new_assets = seed_equipment.where(empty).select(
        (asset_base + F.dense_rank().over(Window.orderBy("_order"))).alias("id"), "name", "equipment_type",
        "category", "location", F.lit("operational").alias("status"), F.lit(0.0).alias("operating_hours"),
        "installed_date", F.lit(None).cast("date").alias("last_maintenance_date"), clock.now().alias("created_at"))
    return new_users, new_assets
