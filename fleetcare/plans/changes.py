"""Jobs that validate request batches and apply changes, writing new snapshots.

Snapshots and quarantines go to a fresh folder per run (under `output`, or the shared
checkpoint folder); the returned result is read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.operators import changes as C
from fleetcare.operators import validation as VAL
from fleetcare.sources.storage import run_folder, write_and_reload, write_parquet
from fleetcare.sources.tables import load_table, load_tables


def _next_id_base(table: DataFrame):
    """Scalar subquery: the table's largest id (0 when empty); new ids are base + seq."""
    return F.coalesce(table.agg(F.max("id")).scalar(), F.lit(0))


def validate_readings(spark: SparkSession, source: str, as_of=None, output: str | None = None) -> DataFrame:
    """Typed, checked readings (one per distinct seq); rejected ones are also written as a quarantine."""
    t = load_tables(spark, source, "reading_batches", "equipment")
    folder = run_folder(spark, "validate_readings", output)
    checked = write_and_reload(VAL.validate_readings(t["reading_batches"], t["equipment"], as_of),
                               f"{folder}/checked")
    write_parquet(checked.where(F.col("error").isNotNull()).select("seq", "raw_equipment_id", "error",
                                                                   "received_at"), f"{folder}/quarantine")
    return checked.select("seq", "equipment_id", "equipment_type", "temperature", "vibration", "voltage",
                          "operating_hours", "maintenance_history", "recorded_at", "error")


def validate_equipment_requests(spark: SparkSession, source: str) -> DataFrame:
    return VAL.validate_equipment_requests(load_table(spark, source, "equipment_requests")).select("seq", "error")


def validate_maintenance_requests(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source, "maintenance_requests", "equipment")
    return VAL.validate_maintenance_requests(t["maintenance_requests"], t["equipment"]).select("seq", "error")


def validate_user_requests(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source, "user_requests", "users")
    return VAL.validate_user_requests(t["user_requests"], t["users"]).select("seq", "error")


def split_patches_by_existence(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source, "patches", "equipment", "maintenance_logs", "alerts", "users")
    return C.split_by_existence(t["patches"], t).select("seq", "target", "record_id", "found")


def advance_last_maintenance(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source, "equipment", "maintenance_logs")
    out = C.advance_last_maintenance(t["equipment"], C.completed_jobs(t["maintenance_logs"]))
    return out.select("id", "last_maintenance_date")


def apply_predictions_to_equipment(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Refresh asset status and hours from the latest predictions; writes the new equipment snapshot."""
    t = load_tables(spark, source, "equipment", "predictions")
    folder = run_folder(spark, "apply_predictions", output)
    snapshot = write_and_reload(C.apply_predictions(t["equipment"], t["predictions"]), f"{folder}/equipment")
    return snapshot.select("id", "name", "status", "operating_hours", "last_prediction_id")


def register_equipment(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Validate new-asset requests; append accepted assets (ids above the current maximum,
    increasing with seq) and their optional first readings; quarantine the rest."""
    t = load_tables(spark, source, "equipment_requests", "equipment")
    folder = run_folder(spark, "register_equipment", output)
    checked = VAL.validate_equipment_requests(t["equipment_requests"])
    base = _next_id_base(t["equipment"])
    checked = checked.withColumn("equipment_id", F.when(F.col("error").isNull(), base + F.col("seq")))
    result = write_and_reload(checked, f"{folder}/results")
    accepted = result.where(F.col("error").isNull())
    write_parquet(accepted.select(
        F.col("equipment_id").alias("id"), "name", "equipment_type", "category", "location", "status",
        "operating_hours", "installed_date", "last_maintenance_date", F.col("received_at").alias("created_at")),
        f"{folder}/equipment_appended")
    write_parquet(accepted.where("reading_added").select(
        F.col("seq").alias("id"), "equipment_id", "temperature", "vibration", "voltage", "operating_hours",
        F.col("received_at").alias("recorded_at")), f"{folder}/sensor_readings_appended")
    write_parquet(result.where(F.col("error").isNotNull()).select("seq", "error", "received_at"),
                  f"{folder}/rejected")
    return result.select("seq", "error", "equipment_id", "name", "equipment_type", "category", "location",
                         "status", "operating_hours", "installed_date", "last_maintenance_date", "reading_added")


def schedule_maintenance(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Validate new jobs; append accepted ones; a job created completed raises its asset's
    last maintenance date (never lowers it)."""
    t = load_tables(spark, source, "maintenance_requests", "maintenance_logs", "equipment")
    folder = run_folder(spark, "schedule_maintenance", output)
    checked = VAL.validate_maintenance_requests(t["maintenance_requests"], t["equipment"])
    base = _next_id_base(t["maintenance_logs"])
    checked = checked.withColumn("maintenance_id", F.when(F.col("error").isNull(), base + F.col("seq")))
    result = write_and_reload(checked, f"{folder}/results")
    accepted = result.where(F.col("error").isNull())
    write_parquet(accepted.select(
        F.col("maintenance_id").alias("id"), "equipment_id", "maintenance_type", "description", "technician",
        "status", "scheduled_date", "completed_date", F.col("submitted_by").alias("created_by"),
        F.col("received_at").alias("created_at")), f"{folder}/maintenance_logs_appended")
    write_parquet(C.advance_last_maintenance(t["equipment"], accepted.select("equipment_id", "completed_date")),
                  f"{folder}/equipment")
    write_parquet(result.where(F.col("error").isNotNull()).select("seq", "error", "received_at"),
                  f"{folder}/rejected")
    return result.select("seq", "error", "maintenance_id", "equipment_id", "maintenance_type", "description",
                         "technician", "status", "scheduled_date", "completed_date")


def register_users(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Validate new staff rows and append accepted ones with defaults; no credentials are kept."""
    t = load_tables(spark, source, "user_requests", "users")
    folder = run_folder(spark, "register_users", output)
    checked = VAL.validate_user_requests(t["user_requests"], t["users"])
    base = _next_id_base(t["users"])
    checked = checked.withColumn("user_id", F.when(F.col("error").isNull(), base + F.col("seq")))
    result = write_and_reload(checked, f"{folder}/results")
    write_parquet(result.where(F.col("error").isNull()).select(
        F.col("user_id").alias("id"), "staff_id", "full_name", "email", "role", "status",
        F.col("received_at").alias("created_at")), f"{folder}/users_appended")
    return result.select("seq", "error", "user_id", "staff_id", "full_name", "email", "role", "status")


def _write_applied(applied: C.Applied, folder: str) -> DataFrame:
    for name, table in applied.tables.items():
        write_parquet(table, f"{folder}/{name}")
    results = write_and_reload(applied.results, f"{folder}/results")
    return results


def patch_equipment(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Apply asset patches; returns the new equipment snapshot (rejections are written)."""
    t = load_tables(spark, source, "patches", "equipment", "users")
    folder = run_folder(spark, "patch_equipment", output)
    _write_applied(C.patch_equipment(t["equipment"], t["patches"], t["users"]), folder)
    return spark.read.parquet(f"{folder}/equipment").select(*t["equipment"].columns)


def patch_maintenance(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Apply job patches; returns the new maintenance snapshot (equipment and rejections are written)."""
    t = load_tables(spark, source, "patches", "maintenance_logs", "equipment", "users")
    folder = run_folder(spark, "patch_maintenance", output)
    _write_applied(C.patch_maintenance(t["maintenance_logs"], t["equipment"], t["patches"], t["users"]), folder)
    return spark.read.parquet(f"{folder}/maintenance_logs").select(*t["maintenance_logs"].columns)


def patch_users(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    t = load_tables(spark, source, "patches", "users")
    folder = run_folder(spark, "patch_users", output)
    _write_applied(C.patch_users(t["users"], t["patches"]), folder)
    return spark.read.parquet(f"{folder}/users").select(*t["users"].columns)


def apply_alert_changes(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    t = load_tables(spark, source, "patches", "alerts", "users")
    folder = run_folder(spark, "apply_alert_changes", output)
    _write_applied(C.apply_alert_changes(t["alerts"], t["patches"], t["users"]), folder)
    return spark.read.parquet(f"{folder}/alerts").select(*t["alerts"].columns)


def delete_equipment(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Remove assets with everything naming them; returns one result row per deletion."""
    t = load_tables(spark, source, "deletions", "equipment", "users", "predictions", "maintenance_logs", "alerts")
    folder = run_folder(spark, "delete_equipment", output)
    return _write_applied(C.delete_equipment(t, t["deletions"], t["users"]), folder)


def delete_maintenance(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    t = load_tables(spark, source, "deletions", "maintenance_logs", "users")
    folder = run_folder(spark, "delete_maintenance", output)
    return _write_applied(C.delete_maintenance(t["maintenance_logs"], t["deletions"], t["users"]), folder)


def delete_users(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    t = load_tables(spark, source, "deletions", "users")
    folder = run_folder(spark, "delete_users", output)
    return _write_applied(C.delete_users(t["users"], t["deletions"]), folder)


def apply_change_log(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Replay every patch and deletion in one arrival order; writes new snapshots of all
    tables and returns one result row per change (seq, record_id, error, target, change)."""
    t = load_tables(spark, source, "patches", "deletions", "equipment", "maintenance_logs", "alerts", "users",
                    "predictions")
    folder = run_folder(spark, "apply_change_log", output)
    return _write_applied(C.apply_change_log(t, t["patches"], t["deletions"]), folder)
