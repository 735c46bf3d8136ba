"""Jobs for table upgrades, starter data and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.operators import reports as R
from fleetcare.operators import views as V
from fleetcare.plans.views import OVERVIEW_COLUMNS
from fleetcare.sources import exports as X
from fleetcare.sources import legacy as L
from fleetcare.sources.storage import run_folder, write_and_reload, write_parquet
from fleetcare.sources.tables import load_tables, table_path


def upgrade_legacy_tables(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Add later columns where missing and rename the legacy role; tables are read as stored
    (without the declared schema) so an older layout is seen as it is."""
    folder = run_folder(spark, "upgrade_legacy_tables", output)
    upgraded = {}
    for name in ("users", "equipment", "predictions", "maintenance_logs"):
        upgraded[name] = L.upgrade_schema(spark.read.parquet(table_path(source, name)), name)
    upgraded["users"] = L.remap_legacy_roles(upgraded["users"])
    for name in ("equipment", "predictions", "maintenance_logs"):
        write_parquet(upgraded[name], f"{folder}/{name}")
    users = write_and_reload(upgraded["users"], f"{folder}/users")
    return users.select("id", "staff_id", "full_name", "email", "role", "status", "created_at")


def seed_if_absent(spark: SparkSession, source: str, as_of=None, output: str | None = None) -> DataFrame:
    """Insert starter staff and assets idempotently and report rows before, inserted and after."""
    t = load_tables(spark, source, "users", "equipment")
    folder = run_folder(spark, "seed_if_absent", output)
    new_users, new_assets = L.seed_if_absent(t["users"], t["equipment"], L.seed_users_frame(spark),
                                             L.seed_equipment_frame(spark), as_of)
    users = write_and_reload(t["users"].unionByName(new_users), f"{folder}/users")
    equipment = write_and_reload(t["equipment"].unionByName(new_assets), f"{folder}/equipment")

    def line(name: str, before: DataFrame, after: DataFrame):
        b = before.agg(F.count(F.lit(1))).scalar()
        a = after.agg(F.count(F.lit(1))).scalar()
        return F.struct(F.lit(name).alias("table_name"), b.alias("rows_before"), (a - b).alias("inserted"),
                        a.alias("rows_after"))

    return spark.range(1).select(F.inline(F.array(line("users", t["users"], users),
                                                  line("equipment", t["equipment"], equipment))))


def export_equipment_json(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write the equipment overview as JSON records and return them read back."""
    t = load_tables(spark, source, "equipment", "predictions")
    folder = run_folder(spark, "export_equipment_json", output)
    overview = V.equipment_overview(t["equipment"], t["predictions"]).select(*OVERVIEW_COLUMNS)
    return X.export_json(overview, f"{folder}/equipment_overview")


def export_report_csv(spark: SparkSession, source: str, report_type: str = "all", as_of=None,
                      date_from=None, date_to=None, output: str | None = None) -> DataFrame:
    """Flatten the overview report by report type and write it as one CSV file."""
    t = load_tables(spark, source, "equipment", "maintenance_logs", "predictions")
    folder = run_folder(spark, "export_report_csv", output)
    report = R.report_overview(spark, t["equipment"], t["maintenance_logs"], t["predictions"], as_of,
                               date_from, date_to)
    rows = X.report_rows(report, report_type, as_of, date_from, date_to)
    return X.export_csv(rows, f"{folder}/report")
