"""Display columns for every kind, and row appends."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from fleetcare.operators import reports as R
from fleetcare.sources.tables import load_tables


def test_display_columns_for_every_kind(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.001"), "equipment", "maintenance_logs", "alerts", "users")
    eq = R.with_display_columns(t["equipment"], "equipment").where("id = 1").first()
    assert eq["code"] == "EQ001" and eq["type_label"] in ("Lathe machine", "Drilling machine",
                                                         "Air conditioner (AC)", "Water pump")
    hours = spark.createDataFrame([(12345.67,), (None,), (3.0,)], "operating_hours double")
    labels = [r["hours_label"] for r in R.with_display_columns(
        hours.withColumn("id", F.lit(1)).withColumn("equipment_type", F.lit("x")).withColumn(
            "installed_date", F.lit(None).cast("date")), "equipment").collect()]
    assert labels == ["12,345.7", "0", "3"]
    job = R.with_display_columns(t["maintenance_logs"], "maintenance").where("scheduled_date IS NULL").first()
    if job is not None:
        assert job["scheduled_day"] == "—" and job["scheduled_label"] == "—"
    user = R.with_display_columns(t["users"], "users").where("id = 1").first()
    assert user["code"] == "USR001" and user["role_label"] == "Administrator"
    assert R.with_display_columns(t["alerts"], "alerts").first()["code"].startswith("AL")
    with pytest.raises(ValueError):
        R.with_display_columns(t["users"], "pets")
