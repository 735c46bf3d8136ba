"""Jobs on how assets behave over time, and the audit of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcare.operators import audit, trends
from fleetcare.sources.storage import run_folder, write_parquet
from fleetcare.sources.tables import load_table, load_tables

STORED = ("equipment", "users", "predictions", "alerts", "maintenance_logs")


def unusual_readings(spark: SparkSession, source: str) -> DataFrame:
    """Flag readings far from what their own asset showed in the 30 days before."""
    return trends.unusual_readings(load_table(spark, source, "predictions"))


def maintenance_effect(spark: SparkSession, source: str) -> DataFrame:
    """Compare each completed job's asset condition just before and just after the work."""
    t = load_tables(spark, source, "maintenance_logs", "predictions")
    return trends.maintenance_effect(t["maintenance_logs"], t["predictions"])


def alert_incidents(spark: SparkSession, source: str, pause_hours: int = 24) -> DataFrame:
    """Condense alerts into incidents: bursts of one asset without a long pause."""
    return trends.alert_incidents(load_table(spark, source, "alerts"), int(pause_hours))


def input_drift(spark: SparkSession, source: str, as_of=None, days: int = 30) -> DataFrame:
    """Measure how far recently scored readings have moved from the inspection-labelled ones."""
    t = load_tables(spark, source, "condition_labels", "predictions", "equipment")
    return trends.input_drift(t["condition_labels"], trends.recent_readings(t["predictions"], t["equipment"], as_of, int(days)))


def unattended_risks(spark: SparkSession, source: str) -> DataFrame:
    """List assets that need maintenance or inspection while no job is planned or done since."""
    t = load_tables(spark, source, "equipment", "predictions", "maintenance_logs")
    return trends.unattended_risks(t["equipment"], t["predictions"], t["maintenance_logs"])


def audit_stored_tables(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Count values that break a rule of the stored tables; `broken_rows` in the run folder names the rows."""
    checked = audit.audit_rows(load_tables(spark, source, *STORED))
    write_parquet(checked.where("broken").drop("broken"), f"{run_folder(spark, 'audit_stored_tables', output)}/broken_rows")
    return audit.audit_summary(checked, list(STORED))
