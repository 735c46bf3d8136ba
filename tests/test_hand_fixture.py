"""Reports over a five-asset fleet against values worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F
from fleetcare.operators import reports as R
from fleetcare.operators import views as V
from tests import fixtures as fx


def ids(df, order="id"):
    return [r[0] for r in df.orderBy(order).select("id").collect()]


def test_latest_prediction_is_highest_id_not_latest_time(spark):
    latest = V.latest_predictions(fx.predictions(spark))
    assert sorted(r["id"] for r in latest.collect()) == [2, 4, 6]


def test_overview_condition_labels(spark):
    overview = V.equipment_overview(fx.equipment(spark), fx.predictions(spark))
    got = [r["condition"] for r in overview.orderBy("id").collect()]
    assert got == ["Critical", "Needs Monitoring", "Healthy", "Not assessed", "Not assessed"]


def test_display_status_rules(spark):
    logs = V.with_display_status(fx.maintenance_logs(spark), fx.AS_OF)
    got = [r["display_status"] for r in logs.orderBy("id").collect()]
    assert got == ["Overdue", "Due Soon", "Due Soon", "Scheduled", "Completed", "Scheduled"]


def test_category_filter_matches_substrings(spark):
    overview = V.equipment_overview(fx.equipment(spark), fx.predictions(spark))
    assert ids(V.search_equipment(overview, category="Laboratory")) == [3, 5]


def test_status_share_rounds_halves_up(spark):
    row = R.equipment_status_share(fx.equipment(spark)).first()
    assert (row["healthy_pct"], row["at_risk_pct"], row["faulty_pct"]) == (60, 20, 20)


def test_risk_breakdown_window_starts_at_a_time_of_day(spark):
    rows = {r["risk_level"]: r["count"] for r in R.risk_breakdown(fx.predictions(spark), fx.AS_OF).collect()}
    assert rows == {"low": 1, "moderate": 1, "high": 1, "critical": 2}


def test_prediction_summary_filters_then_takes_latest(spark):
    def counts(**kw):
        rows = R.prediction_summary(spark, fx.predictions(spark), **kw).collect()
        return [r["equipment_count"] for r in rows]

    assert counts() == [1, 1, 0, 1]
    assert counts(date_to="2024-03-01") == [0, 1, 1, 0]


def test_dashboard_headline_figures(spark):
    preds = fx.predictions(spark)
    raised = R.raise_alerts(preds).select(F.col("prediction_id").alias("id"), "equipment_id", "message",
                                          "severity", "status", "created_at", "resolved_at")
    row = R.dashboard_summary(spark, fx.equipment(spark), raised, fx.maintenance_logs(spark), preds,
                              fx.AS_OF).first()
    assert (row["total_equipment"], row["open_alerts"], row["pending_maintenance"], row["predictions_today"],
            row["healthy_equipment"], row["at_risk_equipment"], row["faulty_equipment"],
            row["maintenance_due"]) == (5, 3, 5, 2, 3, 1, 1, 3)
    assert [r["id"] for r in row["recent_maintenance"]] == [4, 3, 2, 5, 1]


def test_overview_report_with_upper_bound(spark):
    row = R.report_overview(spark, fx.equipment(spark), fx.maintenance_logs(spark), fx.predictions(spark),
                            fx.AS_OF, date_to="2024-03-01").first()
    assert (row["total_equipment"], row["maintenance_records"], row["predictions_made"],
            row["at_risk_faulty"]) == (5, 1, 3, 2)


def test_recent_and_upcoming_jobs(spark):
    logs, eq = fx.maintenance_logs(spark), fx.equipment(spark)
    recent = V.recent_maintenance(logs, eq, fx.AS_OF)
    assert [r["id"] for r in recent.orderBy("position").collect()] == [4, 3, 2, 5, 1]
    upcoming = V.upcoming_maintenance(logs, eq, fx.AS_OF)
    assert [r["id"] for r in upcoming.orderBy("position").collect()] == [1, 2, 3, 4, 6]


def test_alert_messages_round_half_to_even_but_display_rounds_up(spark):
    preds = fx.predictions(spark)
    alerts = {r["prediction_id"]: r["message"] for r in R.raise_alerts(preds).collect()}
    assert sorted(alerts) == [3, 4, 5]
    assert "(confidence 62%)" in alerts[3] and "(confidence 88%)" in alerts[4] and "(confidence 100%)" in alerts[5]
    shown = {r["id"]: r["confidence_pct"] for r in R.display_columns(preds).collect()}
    assert shown[3] == 63


def test_undated_jobs_are_scheduled_but_any_bound_drops_them(spark):
    logs = fx.maintenance_logs(spark)
    unbounded = R.maintenance_status_counts(logs, fx.AS_OF).first()
    bounded = R.maintenance_status_counts(logs, fx.AS_OF, date_from="2000-01-01").first()
    assert unbounded["scheduled"] == 2 and bounded["scheduled"] == 1
    assert (unbounded["due_soon"], unbounded["overdue"], unbounded["completed"]) == (2, 1, 1)
    assert unbounded["scheduled"] + unbounded["due_soon"] + unbounded["overdue"] + unbounded["completed"] == 6
