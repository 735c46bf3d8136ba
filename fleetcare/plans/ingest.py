"""Reading ingestion: validate, score, append predictions and readings, refresh assets,
raise alerts.  One job per batch; the streaming version runs the same steps per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.operators import changes as C
from fleetcare.operators import validation as VAL
from fleetcare.operators.ingestion import (RESULT_COLUMNS, new_alerts, new_predictions, new_readings,
                                           score_accepted)
from fleetcare.plans.model import trained_model
from fleetcare.sources.storage import run_folder, write_and_reload, write_parquet
from fleetcare.sources.tables import load_tables

def ingest_readings(spark: SparkSession, source: str, as_of=None, model_path: str | None = None,
                    output: str | None = None) -> DataFrame:
    """Validate a raw reading batch, score it and fan the results out to every table."""
    t = load_tables(spark, source, "reading_batches", "equipment", "predictions", "alerts")
    folder = run_folder(spark, "ingest_readings", output)
    model = trained_model(spark, source, model_path)
    checked = write_and_reload(VAL.validate_readings(t["reading_batches"], t["equipment"], as_of),
                               f"{folder}/checked")
    accepted, rejected = VAL.split_accepted(checked)
    write_parquet(rejected.select("seq", "raw_equipment_id", "error", "received_at"), f"{folder}/quarantine")
    prediction_base = F.coalesce(t["predictions"].agg(F.max("id")).scalar(), F.lit(0))
    # Only the quarantine needs these columns.
    accepted = accepted.drop("error", "raw_equipment_id", "received_at")
    scored = write_and_reload(score_accepted(model, accepted, prediction_base), f"{folder}/scored")
    preds = new_predictions(scored)
    write_parquet(preds, f"{folder}/predictions_appended")
    write_parquet(new_readings(scored), f"{folder}/sensor_readings_appended")
    write_parquet(C.apply_predictions(t["equipment"], preds).drop("last_prediction_id"), f"{folder}/equipment")
    alert_base = F.coalesce(t["alerts"].agg(F.max("id")).scalar(), F.lit(0))
    write_parquet(new_alerts(scored, alert_base), f"{folder}/alerts_appended")
    return scored.select(*RESULT_COLUMNS)
