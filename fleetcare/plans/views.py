"""Jobs for per-asset views, lists, the activity feed and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.operators import views as V
from fleetcare.sources.tables import load_table, load_tables

OVERVIEW_COLUMNS = ["id", "name", "status", "health", "condition", "last_condition", "last_risk",
                    "last_confidence", "last_prediction_at"]


def _overview(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source, "equipment", "predictions")
    return V.equipment_overview(t["equipment"], t["predictions"])


def equipment_overview(spark: SparkSession, source: str) -> DataFrame:
    """Every asset with its latest prediction and its health and condition labels."""
    return _overview(spark, source).select(*OVERVIEW_COLUMNS)


def equipment_health_labels(spark: SparkSession, source: str) -> DataFrame:
    return _overview(spark, source).select("id", "health", "condition")


def latest_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Each asset's prediction with the highest id."""
    p = load_table(spark, source, "predictions")
    return V.latest_predictions(p).select("equipment_id", "id", "predicted_condition", "risk_level",
                                          "confidence", "created_at")


def filter_equipment(spark: SparkSession, source: str, category: str | None = None,
                     search: str | None = None) -> DataFrame:
    rows = V.filter_equipment(_overview(spark, source), category, search)
    return rows.select("position", "id", "name", "category", "status", "health", "condition")


def lookup_equipment(spark: SparkSession, source: str, ids=(1, 2, 3, 3, 5, 0, -7)) -> DataFrame:
    rows = V.lookup_equipment(_overview(spark, source), ids)
    return rows.select("id", "name", "category", "status", "health", "condition")


def search_equipment(spark: SparkSession, source: str, text: str | None = None,
                     category: str | None = None, health: str | None = None) -> DataFrame:
    rows = V.search_equipment(_overview(spark, source), text, category, health)
    return rows.select("id", "name", "category", "status", "health", "condition")


def maintenance_display_status(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    logs = load_table(spark, source, "maintenance_logs")
    return V.with_display_status(logs, as_of).select("id", "display_status")


def maintenance_list(spark: SparkSession, source: str, as_of=None, status: str | None = None) -> DataFrame:
    t = load_tables(spark, source, "maintenance_logs", "equipment")
    rows = V.maintenance_list(t["maintenance_logs"], t["equipment"], as_of, status)
    return rows.select("position", "id", "equipment_id", "equipment_name", "category",
                       "equipment_location", "maintenance_type", "technician", "status",
                       "scheduled_date", "completed_date", "display_status")


def search_maintenance(spark: SparkSession, source: str, as_of=None, text: str | None = None,
                       maintenance_type: str | None = None, display_status: str | None = None) -> DataFrame:
    t = load_tables(spark, source, "maintenance_logs", "equipment")
    jobs = V.jobs_with_assets(t["maintenance_logs"], t["equipment"], as_of)
    rows = V.search_maintenance(jobs, text, maintenance_type, display_status)
    return rows.select("id", "equipment_name", "technician", "maintenance_type", "display_status")


def alert_list(spark: SparkSession, source: str, status: str | None = None) -> DataFrame:
    t = load_tables(spark, source, "alerts", "equipment")
    rows = V.alert_list(t["alerts"], t["equipment"], status)
    return rows.select("position", "id", "equipment_id", "equipment_name", "equipment_location",
                       "message", "severity", "status", "created_at", "resolved_at")


def search_alerts(spark: SparkSession, source: str, text: str | None = None,
                  status: str | None = None) -> DataFrame:
    t = load_tables(spark, source, "alerts", "equipment")
    rows = V.search_alerts(V.alerts_with_assets(t["alerts"], t["equipment"]), text, status)
    return rows.select("id", "equipment_name", "message", "severity", "status")


def recent_predictions(spark: SparkSession, source: str, equipment_id=None, limit=100) -> DataFrame:
    t = load_tables(spark, source, "predictions", "equipment")
    rows = V.recent_predictions(t["predictions"], t["equipment"], equipment_id, limit)
    return rows.select(F.col("position").cast("int").alias("position"), "id", "equipment_id",
                       "equipment_name", "equipment_location", "equipment_type",
                       "predicted_condition", "risk_level", "confidence", "created_at")


def recent_maintenance(spark: SparkSession, source: str, as_of=None, limit: int = 5) -> DataFrame:
    t = load_tables(spark, source, "maintenance_logs", "equipment")
    rows = V.recent_maintenance(t["maintenance_logs"], t["equipment"], as_of, limit)
    return rows.select(F.col("position").cast("int").alias("position"), "id", "maintenance_type",
                       "scheduled_date", "completed_date", "equipment_name", "display_status")


def upcoming_maintenance(spark: SparkSession, source: str, as_of=None, limit: int = 5) -> DataFrame:
    t = load_tables(spark, source, "maintenance_logs", "equipment")
    rows = V.upcoming_maintenance(t["maintenance_logs"], t["equipment"], as_of, limit)
    return rows.select(F.col("position").cast("int").alias("position"), "id", "equipment_name",
                       "maintenance_type", "scheduled_date", "display_status")


def _feed(spark: SparkSession, source: str, as_of=None, limit: int = 500) -> DataFrame:
    t = load_tables(spark, source, "predictions", "maintenance_logs", "users", "equipment")
    return V.activity_feed(t["predictions"], t["maintenance_logs"], t["users"], t["equipment"],
                           as_of, limit)


def activity_feed(spark: SparkSession, source: str, as_of=None, limit: int = 500) -> DataFrame:
    """The newest records across predictions, jobs and staff accounts in one shape."""
    return _feed(spark, source, as_of, limit)


def search_activity(spark: SparkSession, source: str, as_of=None, text: str | None = None,
                    activity: str | None = None, result: str | None = None) -> DataFrame:
    rows = V.search_activity(_feed(spark, source, as_of), text, activity, result)
    return rows.select("position", "activity", "record_id", "code", "result")


def user_directory(spark: SparkSession, source: str) -> DataFrame:
    rows = V.user_directory(load_table(spark, source, "users"))
    return rows.select("position", "id", "staff_id", "full_name", "email", "role", "status", "created_at")


def search_users(spark: SparkSession, source: str, text: str | None = None,
                 role_label: str | None = None, status: str | None = None) -> DataFrame:
    rows = V.search_users(load_table(spark, source, "users"), text, role_label, status)
    return rows.select("id", "staff_id", "full_name", "role_label", "status")
