"""Jobs that look ahead: relapses after maintenance, limits in reach, critical weeks, honest confidence."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.operators import forecasts
from fleetcare.operators import model as M
from fleetcare.plans.model import trained_model
from fleetcare.sources.storage import run_folder
from fleetcare.sources.tables import load_table, load_tables


def maintenance_survival(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """How long assets stay out of critical condition after each type of maintenance."""
    t = load_tables(spark, source, "maintenance_logs", "predictions")
    return forecasts.maintenance_survival(t["maintenance_logs"], t["predictions"], as_of)


def forecast_limit_crossings(spark: SparkSession, source: str, as_of=None, days: int = 30) -> DataFrame:
    """When each asset's readings will cross the limits of the condition score."""
    return forecasts.limit_crossings(load_table(spark, source, "predictions"), as_of, int(days))


def forecast_critical_assets(spark: SparkSession, source: str, as_of=None, output: str | None = None) -> DataFrame:
    """The chance of each asset to turn critical next week, and the same forecast for the week just ended.

    Each forecast learns from the weeks that ended before it starts.  Both models are saved in the
    run folder, and the forecasts are made with what is read back.
    """
    t = load_tables(spark, source, "equipment", "predictions", "maintenance_logs")
    assets = forecasts.asset_weeks(t["equipment"], t["predictions"], t["maintenance_logs"], as_of).checkpoint()
    folder, result = run_folder(spark, "forecast_critical_assets", output), forecasts.turned_critical(assets)
    for name, start in (("last_week", 1), ("next_week", 0)):
        if assets.isEmpty():
            chances = assets.select("equipment_id", F.lit(0.0).alias(name))
        else:
            forecasts.train_week_model(assets, start, as_of).write().save(f"{folder}/{name}")
            model = PipelineModel.load(f"{folder}/{name}")
            chances = forecasts.week_chances(model, assets, start, as_of).withColumnRenamed("chance", name)
        result = result.join(chances, "equipment_id")
    return result.select("equipment_id", "next_week", "last_week", "was_critical")


def calibrate_confidence(spark: SparkSession, source: str, model_path: str | None = None, output: str | None = None) -> DataFrame:
    """Correct the condition model's confidence by how often inspections found it right.

    The correction learns from four fifths of the inspected readings, is saved in the run folder as
    `correction`, and all readings are corrected with what is read back.
    """
    labels = M.stratified_split(M.known_inputs(load_table(spark, source, "condition_labels")))
    scored = M.score_readings(trained_model(spark, source, model_path), labels).select(
        "id", "predicted_condition", "confidence", (F.col("predicted_condition") == F.col("condition")).alias("correct"),
        "is_test").checkpoint()
    if scored.isEmpty():
        return scored.withColumn("corrected_confidence", F.col("confidence"))
    path = f"{run_folder(spark, 'calibrate_confidence', output)}/correction"
    forecasts.train_correction(scored.where("not is_test")).write().save(path)
    return IsotonicRegressionModel.load(path).transform(scored)
