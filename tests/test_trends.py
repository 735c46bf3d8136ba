"""Edges of the jobs on how assets behave, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetcare import schema
from fleetcare.operators import audit, ordering, trends
from fleetcare.plans import trends as jobs
from fleetcare.sources.tables import load_table
from tests.compare import as_multiset
from tests.fixtures import _frame

START = dt.datetime(2024, 1, 1)


def predictions(spark, rows):
    """rows: (asset, hours after the start, temperature, condition)."""
    return _frame(spark, schema.PREDICTIONS, [
        dict(id=i, equipment_id=asset, temperature=t, vibration=1.0, voltage=0.1, operating_hours=1.0, maintenance_history="recent",
             predicted_condition=condition, created_at=START + dt.timedelta(hours=hours))
        for i, (asset, hours, t, condition) in enumerate(rows, 1)])


def test_baselines_leave_out_the_own_day_and_older_than_30_days(spark):
    days = [0, *[24] * 9, 24 * 30, 24 * 30 + 23, 24 * 31, 24 * 61]
    rows = predictions(spark, [(1, h, 10.0 + h % 5 if h == 24 * 31 else 10.0, "Healthy") for h in days])
    got = {r["id"]: r for r in trends.unusual_readings(rows).collect()}
    assert [got[i]["baseline_count"] for i in (1, 2, 11, 12, 13, 14)] == [0, 1, 10, 10, 11, 1]
    assert (got[11]["temperature_mean"], got[11]["temperature_spread"], got[11]["voltage_spread"]) == (10.0, 0.0, 0.0)
    assert got[13]["unusual"] is False and got[2]["temperature_mean"] is None


def test_shifted_dates_change_no_baseline(spark, data_dir):
    rows = load_table(spark, os.path.join(data_dir, "sf0.001"), "predictions")
    shifted = rows.withColumn("created_at", F.col("created_at") + F.expr("interval 45 days"))
    assert as_multiset(trends.unusual_readings(rows).collect()) == as_multiset(trends.unusual_readings(shifted).collect())


def test_busy_and_other_assets_get_the_same_baselines(spark, monkeypatch):
    # Made-up readings with missing and repeated values, an asset that never varied, a repeated id and rows without asset or date.
    rows = predictions(spark, [(i % 3, 5 * i, None if i % 7 == 0 or i // 5 == 12 else 20.0 + (i % 3) * (i % 11), "Healthy") for i in range(400)])
    rows = rows.withColumn("vibration", F.when(F.col("equipment_id") == 2, F.col("id") / 7)).unionByName(rows.where("id % 50 = 0"))
    rows = rows.withColumns({"equipment_id": F.when(F.col("id") != 17, F.col("equipment_id")), "created_at": F.when(F.col("id") != 18, F.col("created_at"))})
    rounded = [F.round(c, 9).alias(c) if "_mean" in c or "_spread" in c else F.col(c) for c in trends.unusual_readings(rows).columns]
    others = trends.unusual_readings(rows).select(*rounded).collect()
    monkeypatch.setattr(trends, "BUSY_READINGS", 0)
    busy = trends.unusual_readings(rows).select(*rounded).collect()
    assert as_multiset(others) == as_multiset(busy)
    assert len(others) == 406 and {r["temperature_mean"] is None for r in others if r["baseline_count"] >= 10} == {True, False}


def test_readings_of_ordinary_assets_are_shuffled_once(spark):
    text = trends.unusual_readings(predictions(spark, [(1, 0, 1.0, "Healthy")]))._jdf.queryExecution().optimizedPlan().toString()
    others, busy = text.split("\n+- ", 1)
    assert "Window" in others and "Join Inner" not in others and "Join LeftAnti" in others
    assert "Join LeftSemi" in busy


def alerts(spark, rows):
    """rows: (asset, hours after the start, severity, status)."""
    return _frame(spark, schema.ALERTS, [
        dict(id=i, equipment_id=asset, severity=severity, status=status, created_at=START + dt.timedelta(hours=hours),
             resolved_at=START + dt.timedelta(hours=hours + 1) if status == "resolved" else None)
        for i, (asset, hours, severity, status) in enumerate(rows, 1)])


def test_incidents_end_after_a_pause_of_more_than_a_day(spark):
    rows = [(1, 0, "low", "resolved"), (1, 24, "high", "resolved"), (1, 48, "odd", "resolved"),
            (1, 72.001, "odd", "open"), (1, 72.001, "odd", None), (2, 23, "critical", "open"), (2, 25, "medium", "resolved")]
    got = {(r["equipment_id"], r["started_at"]): r for r in trends.alert_incidents(alerts(spark, rows).repartition(3)).collect()}
    first, second, other = (got[key] for key in sorted(got))
    assert (first["alert_count"], first["worst_severity"], first["resolved_at"]) == (3, "high", START + dt.timedelta(hours=49))
    assert (second["alert_count"], second["open_count"], second["worst_severity"], second["resolved_at"]) == (2, 1, None, None)
    assert (other["alert_count"], other["worst_severity"], other["resolved_at"]) == (2, "critical", None)


def readings(spark, rows):
    return spark.createDataFrame([(kind, t, 1.0, 2.0, float("nan"), "recent") for kind, t in rows],
                                 "equipment_type string, temperature double, vibration double, voltage double, "
                                 "operating_hours double, maintenance_history string")


def test_drift_of_equal_disjoint_and_empty_groups(spark):
    one = readings(spark, [("ac", 1.0), ("lathe", 2.0), ("ac", float("nan")), ("ac", 2.0)])
    two = readings(spark, [("x", 0.5), ("y", 0.25)])
    by_feature = lambda a, b: {r["feature"]: r["drift"] for r in trends.input_drift(a, b).collect()}
    assert set(by_feature(one, one).values()) == {0.0}
    apart = by_feature(one, two)
    assert apart == by_feature(two, one)
    assert (apart["temperature"], apart["equipment_type"], apart["operating_hours"]) == (1.0, 1.0, 0.0)
    nan = readings(spark, [("ac", float("nan"))] * 4)
    assert by_feature(one, nan)["temperature"] == 0.75
    empty = trends.input_drift(one, two.limit(0)).collect()
    assert len(empty) == 6 and all((r["labelled_rows"], r["recent_rows"], r["drift"]) == (4, 0, None) for r in empty)


def test_running_totals_cross_partitions(spark):
    rows = spark.range(1000).select((F.col("id") % 3 == 0).alias("k"), "id", F.lit(1).alias("n")).repartition(7)
    got = ordering.running_totals(rows, ["k"], [F.asc("id")], {"n": "so_far"}).collect()
    seen = {True: 0, False: 0}
    for row in sorted(got, key=lambda r: r["id"]):
        seen[row["k"]] += 1
        assert row["so_far"] == seen[row["k"]]


@pytest.mark.parametrize("job, listed", [
    (None, True), (("scheduled", None), False), (("in_progress", None), False), (("completed", None), True), (("Scheduled", None), True),
    (("completed", "2024-01-01"), True), (("completed", "2024-01-02"), False), (("completed", "2024-01-03"), False)])
def test_risks_are_attended_by_planned_or_later_work(spark, job, listed):
    rows = predictions(spark, [(1, 0, 1.0, "Healthy"), (1, 47, 1.0, "Critical"), (2, 0, 1.0, "Critical"), (2, 0, 1.0, "Healthy")])
    assets = _frame(spark, schema.EQUIPMENT, [dict(id=i, name=f"asset {i}") for i in (1, 2, 3)])
    logs = _frame(spark, schema.MAINTENANCE_LOGS, [
        dict(id=1, equipment_id=1, status=job[0], completed_date=job[1] and dt.date.fromisoformat(job[1]))] if job else [])
    got = trends.unattended_risks(assets, rows, logs).collect()
    assert [r["equipment_id"] for r in got] == ([1] if listed else [])


def test_conditions_around_work_go_by_id_and_leave_out_the_day(spark):
    rows = predictions(spark, [(1, 30, 1.0, "Critical"), (1, 0, 1.0, "Needs Monitoring"), (1, 49, 1.0, "Healthy"),
                               (1, 90, 1.0, "other"), (1, 95, 1.0, "Critical")])
    day = lambda n: START.date() + dt.timedelta(days=n)
    logs = _frame(spark, schema.MAINTENANCE_LOGS, [
        dict(id=i, equipment_id=1, status="completed", completed_date=day(n)) for i, n in enumerate((0, 1, 1, 2, 3, 9))])
    got = {r["id"]: (r["condition_before"], r["condition_after"], r["effect"]) for r in trends.maintenance_effect(logs, rows).collect()}
    assert got == {0: (None, "Critical", None), 1: ("Needs Monitoring", "Healthy", "improved"),
                   2: ("Needs Monitoring", "Healthy", "improved"), 3: ("Needs Monitoring", "other", None),
                   4: ("Healthy", None, None), 5: ("Critical", None, None)}


def test_audit_names_the_broken_rows(spark, data_dir, scratch_dir):
    got = jobs.audit_stored_tables(spark, os.path.join(data_dir, "sf0.001"), output=scratch_dir).collect()
    run, = os.listdir(scratch_dir)
    rows = spark.read.parquet(os.path.join(scratch_dir, run, "broken_rows"))
    named = {tuple(r)[:3]: r["count"] for r in rows.groupBy("table_name", "column_name", "rule").count().collect()}
    assert len(got) == 19 and named == {tuple(r)[:3]: r["broken"] for r in got if r["broken"]}


def test_staff_ids_that_differ_in_case_are_all_broken(spark):
    users = _frame(spark, schema.USERS, [dict(id=i, staff_id=s, role="admin") for i, s in enumerate(("a1", "A1", "b", None, None))])
    none = lambda name: _frame(spark, schema.TABLES[name], [])
    checked = audit.audit_rows({"equipment": none("equipment"), "users": users})
    assert sorted(r["id"] for r in checked.where("broken and rule = 'unique'").collect()) == [0, 1]
    assert checked.where("rule = 'unique'").count() == 3
