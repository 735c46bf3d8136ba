"""Counts, breakdowns and the one-row dashboard and overview reports.

One-row reports combine per-table aggregates through scalar subqueries: each table is
scanned once, partial aggregates combine map-side, and no join multiplies rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcare.functions.labels import (action_for, date_label, day_and_month, display_status,
                                        hours_label, initials, percent_half_even, percent_half_up,
                                        recommendation_for, record_code, risk_for, risk_label_for,
                                        role_label, status_for, time_label, type_label)
from fleetcare.operators.sequencing import running
from fleetcare.operators.views import latest_predictions, recent_maintenance
from fleetcare.schema import CONDITION_OUTCOMES, CONDITIONS, DUE_SOON_DAYS
from fleetcare.session import Clock, as_clock


class DateRangeError(ValueError):
    """The From date is later than the To date."""


def _as_date(value) -> _dt.date | None:
    if value in (None, ""):
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def check_range(date_from, date_to) -> tuple[_dt.date | None, _dt.date | None]:
    lo, hi = _as_date(date_from), _as_date(date_to)
    if lo is not None and hi is not None and lo > hi:
        raise DateRangeError("The From date cannot be later than the To date")
    return lo, hi


def in_date_range(day: Column, date_from=None, date_to=None) -> Column:
    """Inclusive calendar bounds; a missing bound does not filter, a NULL day fails any bound."""
    lo, hi = check_range(date_from, date_to)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (day >= Clock.day(lo))
    if hi is not None:
        cond = cond & (day <= Clock.day(hi))
    return cond


def filter_date_range(df: DataFrame, column: str, date_from=None, date_to=None) -> DataFrame:
    """Rows whose UTC calendar date of `column` lies in the inclusive range.

    On a timestamp the bounds become timestamp bounds, which reach the Parquet scan.
    """
    lo, hi = check_range(date_from, date_to)
    c = F.col(column)
    is_ts = dict(df.dtypes)[column] == "timestamp"
    if lo is not None:
        df = df.where(c >= (Clock.ts(_dt.datetime.combine(lo, _dt.time())) if is_ts else Clock.day(lo)))
    if hi is not None:
        upper = hi + _dt.timedelta(days=1)
        df = df.where(c < Clock.ts(_dt.datetime.combine(upper, _dt.time())) if is_ts
                      else c <= Clock.day(hi))
    return df


def _status_counts_struct() -> Column:
    return F.struct(
        F.count_if(F.col("status") == "operational").alias("healthy"),
        F.count_if(F.col("status") == "at_risk").alias("at_risk"),
        F.count_if(F.col("status") == "faulty").alias("faulty"),
    )


def equipment_status_counts(equipment: DataFrame) -> DataFrame:
    """Assets whose status is exactly operational, at_risk, faulty; other statuses count nowhere."""
    return equipment.agg(_status_counts_struct().alias("s")).select("s.*")


def equipment_status_share(equipment: DataFrame) -> DataFrame:
    """Each status count as a whole percentage (halves up) of their sum, a zero sum read as 1."""
    counts = equipment_status_counts(equipment)
    total = F.greatest(F.col("healthy") + F.col("at_risk") + F.col("faulty"), F.lit(1))
    return counts.select(*[
        F.floor(F.col(c) / total * 100 + 0.5).cast("long").alias(f"{c}_pct")
        for c in ("healthy", "at_risk", "faulty")])


def equipment_by_category(equipment: DataFrame) -> DataFrame:
    """Assets per category, compared exactly."""
    return equipment.groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def _job_status_struct(clock: Clock) -> Column:
    label = display_status("status", "scheduled_date", clock)
    return F.struct(
        F.count_if(label == "Scheduled").alias("scheduled"),
        F.count_if(label == "Due Soon").alias("due_soon"),
        F.count_if(label == "Overdue").alias("overdue"),
        F.count_if(label == "Completed").alias("completed"),
    )


def maintenance_status_counts(logs: DataFrame, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """Jobs in the scheduled-date range counted by display status."""
    clock = as_clock(as_of)
    rows = logs.where(in_date_range(F.col("scheduled_date"), date_from, date_to))
    return rows.agg(_job_status_struct(clock).alias("s")).select("s.*")


def maintenance_summary(logs: DataFrame, equipment: DataFrame) -> DataFrame:
    """Jobs whose asset exists, counted per asset category and stored job status."""
    assets = equipment.select(F.col("id").alias("equipment_id"), "category")
    return (logs.select("equipment_id", "status").join(assets, "equipment_id")
            .groupBy("category", "status").agg(F.count(F.lit(1)).alias("count")))


def risk_breakdown(predictions: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Predictions from as_of minus `days` on (no upper bound), counted per risk level."""
    clock = as_clock(as_of)
    return (predictions.where(F.col("created_at") >= clock.days_ago(days))
            .groupBy("risk_level").agg(F.count(F.lit(1)).alias("count")))


def condition_trend(predictions: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Predictions from as_of minus `days` on, counted per UTC day and condition."""
    clock = as_clock(as_of)
    return (predictions.where(F.col("created_at") >= clock.days_ago(days))
            .groupBy(F.to_date("created_at").alias("date"), "predicted_condition")
            .agg(F.count(F.lit(1)).alias("count")))


def condition_counts_by_day(predictions: DataFrame) -> DataFrame:
    """Predictions per UTC day and condition over the whole table."""
    return (predictions.groupBy(F.to_date("created_at").alias("date"), "predicted_condition")
            .agg(F.count(F.lit(1)).alias("count")))


def prediction_summary_struct(predictions: DataFrame, date_from=None, date_to=None) -> Column:
    """Scalar subquery: the four-entry array of assets per latest in-range condition."""
    kept = filter_date_range(predictions.select("id", "equipment_id", "predicted_condition", "created_at"),
                             "created_at", date_from, date_to)
    latest = latest_predictions(kept.select("id", "equipment_id", "predicted_condition"))
    counts = latest.agg(*[F.count_if(F.col("predicted_condition") == c).alias(f"c{i}")
                          for i, c in enumerate(CONDITIONS)])
    entries = counts.select(F.array(*[
        F.struct(F.lit(c).alias("predicted_condition"), F.lit(CONDITION_OUTCOMES[c][0]).alias("risk_level"),
                 F.col(f"c{i}").alias("equipment_count"))
        for i, c in enumerate(CONDITIONS)]).alias("summary"))
    return entries.scalar()


def prediction_summary(spark: SparkSession, predictions: DataFrame, date_from=None,
                       date_to=None) -> DataFrame:
    """Always four rows, Healthy to Critical: assets whose latest in-range prediction has the condition."""
    summary = prediction_summary_struct(predictions, date_from, date_to)
    return spark.range(1).select(F.inline(summary))


def alert_status_counts(alerts: DataFrame) -> DataFrame:
    return alerts.agg(
        F.count_if(F.col("status") == "open").alias("open"),
        F.count_if(F.col("status") == "acknowledged").alias("acknowledged"),
        F.count_if(F.col("status") == "resolved").alias("resolved"),
        F.count(F.lit(1)).alias("total"),
    )


def user_counts(users: DataFrame) -> DataFrame:
    """Total, administrators (role exactly admin), every other role, and active accounts."""
    return users.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("role") == "admin").alias("administrators"),
        F.count_if(F.col("role").isNull() | (F.col("role") != "admin")).alias("staff"),
        F.count_if(F.col("status") == "active").alias("active"),
    )


def activity_counts(spark: SparkSession, predictions: DataFrame, logs: DataFrame,
                    users: DataFrame) -> DataFrame:
    """Whole-table counts behind the activity feed, regardless of its limit."""
    p = predictions.agg(F.count(F.lit(1))).scalar()
    m = logs.agg(F.count(F.lit(1))).scalar()
    u = users.agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(p.alias("predictions"), m.alias("maintenance"),
                                 u.alias("users"), (p + m + u).alias("total"))


def dashboard_summary(spark: SparkSession, equipment: DataFrame, alerts: DataFrame,
                      logs: DataFrame, predictions: DataFrame, as_of=None) -> DataFrame:
    """The fleet dashboard in one row: headline counts, breakdowns and the five latest jobs."""
    clock = as_clock(as_of)
    fleet = equipment.agg(F.struct(F.count(F.lit(1)).alias("total"),
                                   _status_counts_struct().alias("s")).alias("v")).scalar()
    categories = (equipment_by_category(equipment)
                  .agg(F.array_sort(F.collect_list(F.struct("category", "count"))).alias("v"))).scalar()
    open_alerts = alerts.agg(F.count_if(F.col("status") == "open")).scalar()
    label = display_status("status", "scheduled_date", clock)
    jobs = logs.agg(F.struct(
        F.count_if(F.col("status").isin("scheduled", "in_progress")).alias("pending"),
        F.count_if(label.isin("Due Soon", "Overdue")).alias("due")).alias("v")).scalar()
    today = predictions.agg(F.count_if(
        (F.col("created_at") >= clock.ts(_dt.datetime.combine(clock.today, _dt.time())))
        & (F.col("created_at") < clock.ts(_dt.datetime.combine(clock.today + _dt.timedelta(days=1),
                                                                  _dt.time()))))).scalar()
    risks = (risk_breakdown(predictions, clock)
             .agg(F.array_sort(F.collect_list(F.struct("risk_level", "count"))).alias("v"))).scalar()
    recent_items = (recent_maintenance(logs, equipment, clock)
                    .agg(F.array_sort(F.collect_list(F.struct(
                        "position", "id", "maintenance_type", "scheduled_date", "completed_date",
                        "equipment_name", "display_status"))).alias("v"))
                    .select(F.transform("v", lambda r: F.struct(
                        r["id"].alias("id"), r["maintenance_type"].alias("maintenance_type"),
                        r["scheduled_date"].alias("scheduled_date"),
                        r["completed_date"].alias("completed_date"),
                        r["equipment_name"].alias("equipment_name"),
                        r["display_status"].alias("display_status"))))).scalar()
    return spark.range(1).select(
        fleet["total"].alias("total_equipment"),
        open_alerts.alias("open_alerts"),
        jobs["pending"].alias("pending_maintenance"),
        today.alias("predictions_today"),
        fleet["s"]["healthy"].alias("healthy_equipment"),
        fleet["s"]["at_risk"].alias("at_risk_equipment"),
        fleet["s"]["faulty"].alias("faulty_equipment"),
        jobs["due"].alias("maintenance_due"),
        F.lit(DUE_SOON_DAYS).cast("int").alias("due_soon_days"),
        F.coalesce(categories, F.array().cast("array<struct<category:string,count:bigint>>"))
        .alias("equipment_by_category"),
        F.coalesce(risks, F.array().cast("array<struct<risk_level:string,count:bigint>>"))
        .alias("risk_breakdown_30d"),
        F.coalesce(recent_items, F.array().cast(
            "array<struct<id:bigint,maintenance_type:string,scheduled_date:date,"
            "completed_date:date,equipment_name:string,display_status:string>>"))
        .alias("recent_maintenance"),
    )


def report_overview(spark: SparkSession, equipment: DataFrame, logs: DataFrame,
                    predictions: DataFrame, as_of=None, date_from=None, date_to=None) -> DataFrame:
    """The date-ranged overview report in one row.

    Equipment figures ignore the range; jobs count by scheduled date and predictions by
    the date they were made; overdue is still judged against today.
    """
    clock = as_clock(as_of)
    lo, hi = check_range(date_from, date_to)
    fleet = equipment.agg(F.struct(F.count(F.lit(1)).alias("total"),
                                   _status_counts_struct().alias("s")).alias("v")).scalar()
    jobs = (logs.where(in_date_range(F.col("scheduled_date"), lo, hi))
            .agg(_job_status_struct(clock).alias("v"))).scalar()
    made = filter_date_range(predictions.select("created_at"), "created_at", lo, hi).agg(
        F.count(F.lit(1))).scalar()
    summary = prediction_summary_struct(predictions, lo, hi)
    s = fleet["s"]
    return spark.range(1).select(
        (Clock.day(lo) if lo else F.lit(None).cast("date")).alias("date_from"),
        (Clock.day(hi) if hi else F.lit(None).cast("date")).alias("date_to"),
        fleet["total"].alias("total_equipment"),
        (jobs["scheduled"] + jobs["due_soon"] + jobs["overdue"] + jobs["completed"])
        .alias("maintenance_records"),
        made.alias("predictions_made"),
        (s["at_risk"] + s["faulty"]).alias("at_risk_faulty"),
        s["healthy"].alias("healthy"), s["at_risk"].alias("at_risk"), s["faulty"].alias("faulty"),
        jobs["scheduled"].alias("scheduled"), jobs["due_soon"].alias("due_soon"),
        jobs["overdue"].alias("overdue"), jobs["completed"].alias("completed"),
        summary.alias("prediction_summary"),
    )


def condition_outcomes(predictions: DataFrame) -> DataFrame:
    """Risk, risk label, resulting equipment status, recommendation and report action per prediction."""
    c = F.col("predicted_condition")
    return predictions.select("id", risk_for(c).alias("risk_level"), risk_label_for(c).alias("risk_label"),
                              status_for(c).alias("equipment_status"),
                              recommendation_for(c).alias("recommendation"),
                              action_for(c).alias("report_action"))


def display_columns(predictions: DataFrame) -> DataFrame:
    """Export-ready code, confidence percent, date and time labels and creator initials."""
    return with_display_columns(predictions, "predictions").select(
        "id", "code", "confidence_pct", "date_label", "time_label", "initials")


def with_display_columns(df: DataFrame, kind: str) -> DataFrame:
    """Add export-ready labels to a table of one kind of record.

    equipment: code, type_label, hours_label, installed_label; predictions: code,
    confidence_pct, date_label, time_label, initials; maintenance: code, scheduled_label,
    scheduled_day, scheduled_month; alerts: code, date_label, time_label; users: code,
    role_label, initials.
    """
    if kind == "equipment":
        return df.withColumns({"code": record_code("EQ", "id"), "type_label": type_label("equipment_type"),
                               "hours_label": hours_label("operating_hours"),
                               "installed_label": date_label("installed_date")})
    if kind == "predictions":
        return df.withColumns({"code": record_code("PR", "id"),
                               "confidence_pct": percent_half_up("confidence").cast("int"),
                               "date_label": date_label("created_at"), "time_label": time_label("created_at"),
                               "initials": initials("created_by")})
    if kind == "maintenance":
        day, month = day_and_month("scheduled_date")
        return df.withColumns({"code": record_code("MT", "id"), "scheduled_label": date_label("scheduled_date"),
                               "scheduled_day": day, "scheduled_month": month})
    if kind == "alerts":
        return df.withColumns({"code": record_code("AL", "id"), "date_label": date_label("created_at"),
                               "time_label": time_label("created_at")})
    if kind == "users":
        return df.withColumns({"code": record_code("USR", "id"), "role_label": role_label("role"),
                               "initials": initials("full_name")})
    raise ValueError(f"unknown kind {kind!r}")


def alert_message(condition: Column, confidence: Column) -> Column:
    return F.format_string("Prediction flagged %s (confidence %d%%)", condition,
                           percent_half_even(confidence).cast("int"))


def raise_alerts(predictions: DataFrame) -> DataFrame:
    """One open alert per high or critical prediction; not deduplicated per asset."""
    return predictions.where(F.col("risk_level").isin("high", "critical")).select(
        F.col("id").alias("prediction_id"), "equipment_id",
        alert_message(F.col("predicted_condition"), F.col("confidence")).alias("message"),
        F.col("risk_level").alias("severity"), F.lit("open").alias("status"), "created_at",
        F.lit(None).cast("timestamp").alias("resolved_at"))


def condition_runs(predictions: DataFrame) -> DataFrame:
    """Runs of consecutive predictions (by id) with the same condition, per asset.

    One row per run: equipment_id, run (1, 2, ... per asset), predicted_condition, the
    first and last prediction ids and times, and how many predictions it spans.  The
    previous condition and the run number come from the block scan of `sequencing`, so
    an asset with a large share of all predictions is still spread over many tasks.
    """
    p = predictions.select("id", "equipment_id", "predicted_condition", "created_at")
    # Each prediction appears twice: first as a lookup of the condition before it, then as
    # the event that sets the condition.
    lookups = p.select("equipment_id", (F.col("id") * 2).alias("_ord"), F.col("id").alias("_query"),
                       F.lit(None).cast("string").alias("_set"))
    events = p.select("equipment_id", (F.col("id") * 2 + 1).alias("_ord"), F.lit(None).cast("long").alias("_query"),
                      F.col("predicted_condition").alias("_set"))
    before = running(lookups.unionByName(events), ["equipment_id"], "_ord", [("_previous", "last", "_set")])
    before = before.where(F.col("_query").isNotNull()).select(F.col("_query").alias("id"), "_previous")
    starts = p.join(before, "id").withColumn(
        "_start", F.when(F.col("_previous").isNull() | (F.col("_previous") != F.col("predicted_condition")), 1)
        .otherwise(0))
    numbered = running(starts, ["equipment_id"], "id", [("run", "sum", "_start")])
    return numbered.groupBy("equipment_id", "run").agg(
        F.first("predicted_condition").alias("predicted_condition"),
        F.min("id").alias("first_prediction_id"), F.max("id").alias("last_prediction_id"),
        F.min_by("created_at", "id").alias("started_at"), F.max_by("created_at", "id").alias("ended_at"),
        F.count(F.lit(1)).alias("predictions"))


def sensor_daily_summary(readings: DataFrame, time_column: str = "created_at") -> DataFrame:
    """Per asset and UTC day: how many readings, and the minimum, mean and maximum of
    temperature, vibration and voltage, with the operating hours of the day's last reading.

    Works on any table of readings (stored predictions carry the readings they scored).
    One grouped aggregate, combined map-side, so a busy asset costs no single task.
    """
    aggs = [F.count(F.lit(1)).alias("readings")]
    for c in ("temperature", "vibration", "voltage"):
        aggs += [F.min(c).alias(f"{c}_min"), F.avg(c).alias(f"{c}_mean"), F.max(c).alias(f"{c}_max")]
    aggs.append(F.max_by("operating_hours", F.struct(time_column, "id")).alias("operating_hours_last"))
    return readings.groupBy("equipment_id", F.to_date(time_column).alias("date")).agg(*aggs)
