"""Searches: text in any case and place, literal pattern characters, NULL fields, combined filters."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetcare.operators import views as V

# All rows here are made up for the tests.


@pytest.fixture(scope="module")
def staff(spark):
    return spark.createDataFrame([
        (1, "A-1", "Ana 100% Silva", "ana@x.example", "admin", "active"),
        (2, "B_2", "Bo Li", None, "technical_staff", "active"),
        (3, "BX2", "Cy Anand", "cy@x.example", "technical_staff", "inactive"),
    ], "id long, staff_id string, full_name string, email string, role string, status string")


def ids(rows, column="id"):
    return sorted(row[column] for row in rows.collect())


def test_user_search_matches_text_literally(staff):
    assert ids(V.search_users(staff, "ana")) == [1, 3]
    assert ids(V.search_users(staff, "  ANA ")) == [1, 3]
    assert ids(V.search_users(staff, "100%")) == [1]
    assert ids(V.search_users(staff, "b_2")) == [2]
    assert ids(V.search_users(staff, "x.example")) == [1, 3]
    assert ids(V.search_users(staff, "nobody")) == []
    assert ids(V.search_users(staff, "an", status="inactive")) == [3]
    assert ids(V.search_users(staff, "")) == [1, 2, 3]


def feed(spark, count):
    start = dt.datetime(2024, 3, 1)
    users = spark.createDataFrame(
        [(n, f"s{n}", f"Person {n}", None, "admin", "active", start + dt.timedelta(minutes=n)) for n in range(count)],
        "id long, staff_id string, full_name string, email string, role string, status string, created_at timestamp")
    nothing = spark.range(0)
    predictions = nothing.selectExpr(
        "id", "id as equipment_id", "string(null) as created_by", "string(null) as predicted_condition",
        "string(null) as risk_level", "double(null) as confidence", "timestamp(null) as created_at")
    logs = nothing.selectExpr(
        "id", "id as equipment_id", "string(null) as created_by", "string(null) as technician", "string(null) as status",
        "string(null) as maintenance_type", "date(null) as scheduled_date", "date(null) as completed_date",
        "timestamp(null) as created_at")
    equipment = nothing.selectExpr("id", "string(null) as name", "string(null) as location")
    return V.activity_feed(predictions, logs, users, equipment, limit=20)


def test_activity_search_only_sees_the_newest_records(spark):
    newest = feed(spark, 50)
    assert ids(V.search_activity(newest, "person 4"), "record_id") == list(range(40, 50))
    assert ids(V.search_activity(newest, "person 29"), "record_id") == []
    assert ids(V.search_activity(newest, "person", activity="maintenance"), "record_id") == []
    assert V.search_activity(newest, "person", activity="user", result="active").count() == 20


def test_equipment_maintenance_and_alert_searches(spark):
    assets = spark.createDataFrame([
        (1, "Lathe_1", "Hall A", "Machining", "Healthy"), (2, "Lathe 2", None, "machining", "Critical"),
    ], "id long, name string, location string, category string, health string")
    assert ids(V.search_equipment(assets, "lathe_")) == [1]
    assert ids(V.search_equipment(assets, " LATHE ")) == [1, 2]
    assert ids(V.search_equipment(assets, "machin", health="Critical")) == [2]
    jobs = spark.createDataFrame([
        (1, "Pump", "Ana", "oil 50%", "Overdue"), (2, "Pump", None, "Inspection", "Completed"),
    ], "id long, equipment_name string, technician string, maintenance_type string, display_status string")
    assert ids(V.search_maintenance(jobs, "50%")) == [1]
    assert ids(V.search_maintenance(jobs, "pump", status_label="Completed")) == [2]
    assert ids(V.search_maintenance(jobs, "ana", maintenance_type="inspection")) == []
    alerts = spark.createDataFrame([(1, "Pump", "Needs a look", "high", "open"), (2, "Fan", None, "critical", "resolved")],
                                   "id long, equipment_name string, message string, severity string, status string")
    assert ids(V.search_alerts(alerts, "look")) == [1]
    assert ids(V.search_alerts(alerts, "CRIT", status="resolved")) == [2]
