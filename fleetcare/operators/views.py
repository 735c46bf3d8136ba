"""Lists and per-asset views: the latest prediction per asset, the equipment overview,
maintenance and alert lists, recent and upcoming work, the activity feed and searches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcare.functions.labels import (display_status, health_label, record_code, role_label)
from fleetcare.functions.search import (contains_ignoring_case, like_ignoring_case, matches_text)
from fleetcare.operators.ordering import number_rows, top_rows, top_rows_with_parent
from fleetcare.session import as_clock


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Each asset's latest prediction, latest meaning the highest id (not the latest time).

    `max_by` combines map-side before the shuffle, so an asset holding a large share of
    all predictions still sends one partial row per input partition.
    """
    rest = [c for c in predictions.columns if c != "equipment_id"]
    best = predictions.groupBy("equipment_id").agg(F.max_by(F.struct(*rest), "id").alias("_p"))
    return best.select("equipment_id", "_p.*")


def with_health_labels(df: DataFrame) -> DataFrame:
    """Add `health` (from the stored status; unknown statuses read as Healthy) and
    `condition` (the last assessed condition, or 'Not assessed')."""
    return (df.withColumn("health", health_label("status"))
            .withColumn("condition", F.coalesce("last_condition", F.lit("Not assessed"))))


def equipment_overview(equipment: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every asset with its latest prediction (NULLs if never scored) and health and condition labels."""
    latest = latest_predictions(
        predictions.select("id", "equipment_id", "predicted_condition", "risk_level",
                           "confidence", "created_at")
    ).select(
        F.col("equipment_id").alias("id"),
        F.col("predicted_condition").alias("last_condition"),
        F.col("risk_level").alias("last_risk"),
        F.col("confidence").alias("last_confidence"),
        F.col("created_at").alias("last_prediction_at"),
    )
    return with_health_labels(equipment.join(latest, "id", "left"))


def equipment_health_labels(equipment: DataFrame, predictions: DataFrame) -> DataFrame:
    return equipment_overview(equipment, predictions).select("id", "health", "condition")


def filter_equipment(overview: DataFrame, category: str | None = None,
                     search: str | None = None) -> DataFrame:
    """Overview rows by category (ignoring case) and a name pattern %search%, numbered by id."""
    rows = overview
    if category:
        rows = rows.where(F.lower("category") == category.lower())
    if search:
        rows = rows.where(like_ignoring_case("name", f"%{search}%"))
    return number_rows(rows, [F.col("id").asc()])


def lookup_equipment(overview: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Overview rows for the listed ids; repeats give one row, unknown ids none."""
    wanted = sorted({int(i) for i in ids})
    return overview.where(F.col("id").isin(wanted))


def search_equipment(overview: DataFrame, text: str | None = None, category: str | None = None,
                     health: str | None = None) -> DataFrame:
    rows = overview.where(matches_text(text, ["name", "location", "category"]))
    if category:
        rows = rows.where(contains_ignoring_case("category", category))
    if health:
        rows = rows.where(F.col("health") == health)
    return rows


def with_display_status(logs: DataFrame, as_of=None) -> DataFrame:
    clock = as_clock(as_of)
    return logs.withColumn("display_status", display_status("status", "scheduled_date", clock))


def jobs_with_assets(logs: DataFrame, equipment: DataFrame, as_of=None) -> DataFrame:
    """Jobs whose asset exists, with the asset's name, category and location and a display status."""
    assets = equipment.select(F.col("id").alias("equipment_id"),
                              F.col("name").alias("equipment_name"), "category",
                              F.col("location").alias("equipment_location"))
    return with_display_status(logs.join(assets, "equipment_id"), as_of)


def maintenance_list(logs: DataFrame, equipment: DataFrame, as_of=None,
                     status: str | None = None) -> DataFrame:
    """Jobs with asset details, optionally by stored status (ignoring case), numbered by
    scheduled date descending (no date last), then id descending."""
    rows = jobs_with_assets(logs, equipment, as_of)
    if status:
        rows = rows.where(F.lower("status") == status.lower())
    return number_rows(rows, [F.col("scheduled_date").desc_nulls_last(), F.col("id").desc()])


def search_maintenance(jobs: DataFrame, text: str | None = None, maintenance_type: str | None = None,
                       status_label: str | None = None) -> DataFrame:
    rows = jobs.where(matches_text(text, ["equipment_name", "technician", "maintenance_type"]))
    if maintenance_type:
        rows = rows.where(contains_ignoring_case("maintenance_type", maintenance_type))
    if status_label:
        rows = rows.where(F.col("display_status") == status_label)
    return rows


def alerts_with_assets(alerts: DataFrame, equipment: DataFrame) -> DataFrame:
    assets = equipment.select(F.col("id").alias("equipment_id"),
                              F.col("name").alias("equipment_name"),
                              F.col("location").alias("equipment_location"))
    return alerts.join(assets, "equipment_id")


def alert_list(alerts: DataFrame, equipment: DataFrame, status: str | None = None) -> DataFrame:
    """Alerts whose asset exists, optionally by status (ignoring case), newest first."""
    rows = alerts_with_assets(alerts, equipment)
    if status:
        rows = rows.where(F.lower("status") == status.lower())
    return number_rows(rows, [F.col("created_at").desc(), F.col("id").desc()])


def search_alerts(rows: DataFrame, text: str | None = None, status: str | None = None) -> DataFrame:
    rows = rows.where(matches_text(text, ["equipment_name", "message", "severity"]))
    if status:
        rows = rows.where(F.col("status") == status)
    return rows


def clamp_limit(limit, default: int = 100, low: int = 1, high: int = 500) -> int:
    """A list size clamped to low..high; anything that is not an integer gives the default."""
    try:
        value = int(limit) if not isinstance(limit, float) else int(str(limit))
    except (TypeError, ValueError):
        return default
    return max(low, min(value, high))


def recent_predictions(predictions: DataFrame, equipment: DataFrame, equipment_id=None,
                       limit=100) -> DataFrame:
    """The newest predictions (highest ids) with asset details, optionally for one asset."""
    n = clamp_limit(limit)
    rows = predictions
    if equipment_id not in (None, ""):
        # A value that is not a whole number names no asset.
        rows = rows.where(F.col("equipment_id") == F.lit(str(equipment_id)).try_cast("long"))
    assets = equipment.select(F.col("id").alias("equipment_id"),
                              F.col("name").alias("equipment_name"),
                              F.col("location").alias("equipment_location"), "equipment_type")
    return top_rows_with_parent(rows, assets, "equipment_id", [F.col("id").desc()], n)


def _asset_details(equipment: DataFrame) -> DataFrame:
    return equipment.select(F.col("id").alias("equipment_id"), F.col("name").alias("equipment_name"),
                            "category", F.col("location").alias("equipment_location"))


def recent_maintenance(logs: DataFrame, equipment: DataFrame, as_of=None, limit: int = 5) -> DataFrame:
    """The most recent jobs by completion date, else scheduled date; future dates count."""
    when = F.coalesce("completed_date", "scheduled_date")
    top = top_rows_with_parent(logs, _asset_details(equipment), "equipment_id",
                               [when.desc_nulls_last(), F.col("id").desc()], limit)
    return with_display_status(top, as_of)


def upcoming_maintenance(logs: DataFrame, equipment: DataFrame, as_of=None, limit: int = 5) -> DataFrame:
    """The next unfinished jobs by scheduled date (overdue first, no date last), then id."""
    open_jobs = logs.where(F.col("status") != "completed")
    top = top_rows_with_parent(open_jobs, _asset_details(equipment), "equipment_id",
                               [F.col("scheduled_date").asc_nulls_last(), F.col("id").asc()], limit)
    return with_display_status(top, as_of)


FEED_COLUMNS = ["activity", "record_id", "occurred_at", "equipment_name", "equipment_location",
                "actor", "result", "risk_level", "confidence", "maintenance_type",
                "scheduled_date", "role"]


def feed_order():
    """Newest first; ties by activity ascending, then record id descending."""
    return [F.col("occurred_at").desc(), F.col("activity").asc(), F.col("record_id").desc()]


def activity_records(predictions: DataFrame, logs: DataFrame, users: DataFrame,
                     equipment: DataFrame, as_of=None) -> DataFrame:
    """Predictions, jobs (both with an existing asset) and staff accounts in one shape.

    Each record pairs its creation time with its current state; it is not an audit log.
    """
    clock = as_clock(as_of)
    assets = equipment.select(F.col("id").alias("equipment_id"),
                              F.col("name").alias("equipment_name"),
                              F.col("location").alias("equipment_location"))
    preds = predictions.join(assets, "equipment_id").select(
        F.lit("prediction").alias("activity"), F.col("id").alias("record_id"),
        F.col("created_at").alias("occurred_at"), "equipment_name", "equipment_location",
        F.col("created_by").alias("actor"), F.col("predicted_condition").alias("result"),
        "risk_level", "confidence")
    jobs = logs.join(assets, "equipment_id").select(
        F.lit("maintenance").alias("activity"), F.col("id").alias("record_id"),
        F.col("created_at").alias("occurred_at"), "equipment_name", "equipment_location",
        F.coalesce("created_by", "technician").alias("actor"),
        display_status("status", "scheduled_date", clock).alias("result"),
        "maintenance_type", "scheduled_date")
    staff = users.select(
        F.lit("user").alias("activity"), F.col("id").alias("record_id"),
        F.col("created_at").alias("occurred_at"), F.col("full_name").alias("actor"),
        F.when(F.col("status") == "active", "Active").otherwise("Inactive").alias("result"),
        "role")
    union = preds.unionByName(jobs, allowMissingColumns=True).unionByName(staff, allowMissingColumns=True)
    return union.select(*FEED_COLUMNS)


def activity_feed(predictions: DataFrame, logs: DataFrame, users: DataFrame, equipment: DataFrame,
                  as_of=None, limit: int = 500) -> DataFrame:
    """The newest `limit` records, ties by activity then record id descending.

    The overall newest records are among each source's newest, so each source is cut to
    its own top `limit` (predictions and jobs among those whose asset exists) before the
    union; no source is joined or shuffled whole.
    """
    newest_first = [F.col("created_at").desc(), F.col("id").desc()]
    assets = equipment.select(F.col("id").alias("equipment_id"))
    preds = top_rows_with_parent(predictions, assets, "equipment_id", newest_first, limit).drop("position")
    jobs = top_rows_with_parent(logs, assets, "equipment_id", newest_first, limit).drop("position")
    staff = users.orderBy(*newest_first).limit(limit)
    records = activity_records(preds, jobs, staff, equipment, as_of)
    feed = top_rows(records, feed_order(), limit).withColumn("position", F.col("position").cast("int"))
    return feed.select("position", *FEED_COLUMNS)


def search_activity(feed: DataFrame, text: str | None = None, activity: str | None = None,
                    result: str | None = None) -> DataFrame:
    """Search the feed after its cut by record code, kind label, asset, actor and result."""
    prefix = F.when(F.col("activity") == "prediction", "PR").when(
        F.col("activity") == "maintenance", "MT").otherwise("USR")
    kind = F.when(F.col("activity") == "prediction", "Prediction").when(
        F.col("activity") == "maintenance", "Maintenance").otherwise("User")
    rows = feed.withColumn("code", record_code(prefix, "record_id")).withColumn("kind_label", kind)
    rows = rows.where(matches_text(text, ["code", "kind_label", "equipment_name", "actor", "result"]))
    if activity:
        rows = rows.where(F.col("activity") == activity)
    if result:
        rows = rows.where(F.lower("result") == result)
    return rows


def user_directory(users: DataFrame) -> DataFrame:
    """Staff accounts without credentials, numbered by id."""
    cols = ["id", "staff_id", "full_name", "email", "role", "status", "created_at"]
    return number_rows(users.select(*cols), [F.col("id").asc()])


def search_users(users: DataFrame, text: str | None = None, role: str | None = None,
                 status: str | None = None) -> DataFrame:
    rows = users.withColumn("role_label", role_label("role"))
    rows = rows.where(matches_text(text, ["full_name", "staff_id", "email", "role_label"]))
    if role:
        rows = rows.where(F.lower("role_label") == role)
    if status:
        rows = rows.where(F.col("status") == status)
    return rows
