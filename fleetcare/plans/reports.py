"""Jobs for counts, breakdowns, the dashboard and the overview report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.operators import reports as R
from fleetcare.sources.tables import load_table, load_tables


def equipment_status_counts(spark: SparkSession, source: str) -> DataFrame:
    return R.equipment_status_counts(load_table(spark, source, "equipment"))


def equipment_status_share(spark: SparkSession, source: str) -> DataFrame:
    return R.equipment_status_share(load_table(spark, source, "equipment"))


def equipment_by_category(spark: SparkSession, source: str) -> DataFrame:
    return R.equipment_by_category(load_table(spark, source, "equipment"))


def maintenance_status_counts(spark: SparkSession, source: str, as_of=None, date_from=None,
                              date_to=None) -> DataFrame:
    return R.maintenance_status_counts(load_table(spark, source, "maintenance_logs"), as_of,
                                       date_from, date_to)


def maintenance_summary(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source, "maintenance_logs", "equipment")
    return R.maintenance_summary(t["maintenance_logs"], t["equipment"])


def risk_breakdown(spark: SparkSession, source: str, as_of=None, days: int = 30) -> DataFrame:
    return R.risk_breakdown(load_table(spark, source, "predictions"), as_of, days)


def condition_trend(spark: SparkSession, source: str, as_of=None, days: int = 30) -> DataFrame:
    return R.condition_trend(load_table(spark, source, "predictions"), as_of, days)


def prediction_summary(spark: SparkSession, source: str, date_from=None, date_to=None) -> DataFrame:
    return R.prediction_summary(spark, load_table(spark, source, "predictions"), date_from, date_to)


def predictions_in_date_range(spark: SparkSession, source: str, date_from=None,
                              date_to=None) -> DataFrame:
    """Predictions made between two optional dates, inclusive; a reversed range is an error."""
    p = load_table(spark, source, "predictions").select(
        "id", "equipment_id", "predicted_condition", "risk_level", "confidence", "created_at")
    return R.filter_date_range(p, "created_at", date_from, date_to)


def alert_status_counts(spark: SparkSession, source: str) -> DataFrame:
    return R.alert_status_counts(load_table(spark, source, "alerts"))


def user_counts(spark: SparkSession, source: str) -> DataFrame:
    return R.user_counts(load_table(spark, source, "users"))


def activity_counts(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source, "predictions", "maintenance_logs", "users")
    return R.activity_counts(spark, t["predictions"], t["maintenance_logs"], t["users"])


def dashboard_summary(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    t = load_tables(spark, source, "equipment", "alerts", "maintenance_logs", "predictions")
    return R.dashboard_summary(spark, t["equipment"], t["alerts"], t["maintenance_logs"],
                               t["predictions"], as_of)


def report_overview(spark: SparkSession, source: str, as_of=None, date_from=None,
                    date_to=None) -> DataFrame:
    t = load_tables(spark, source, "equipment", "maintenance_logs", "predictions")
    return R.report_overview(spark, t["equipment"], t["maintenance_logs"], t["predictions"],
                             as_of, date_from, date_to)


def condition_outcomes(spark: SparkSession, source: str) -> DataFrame:
    return R.condition_outcomes(load_table(spark, source, "predictions"))


def display_columns(spark: SparkSession, source: str) -> DataFrame:
    return R.display_columns(load_table(spark, source, "predictions"))


def raise_alerts(spark: SparkSession, source: str) -> DataFrame:
    return R.raise_alerts(load_table(spark, source, "predictions"))


def condition_runs(spark: SparkSession, source: str) -> DataFrame:
    """Stretches of consecutive same-condition predictions per asset."""
    return R.condition_runs(load_table(spark, source, "predictions")).select(
        "equipment_id", F.col("run").cast("long").alias("run"), "predicted_condition", "first_prediction_id",
        "last_prediction_id", "started_at", "ended_at", "predictions")


def sensor_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    """Daily sensor figures per asset, from the readings stored with each prediction."""
    return R.sensor_daily_summary(load_table(spark, source, "predictions"))
