"""A hand-sized fleet, made up for the tests, whose expected report values are worked out by
hand (clock 2024-03-15 12:00 UTC)."""

from __future__ import annotations

import datetime as dt

from fleetcare import schema

AS_OF = "2024-03-15 12:00:00"


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _d(text: str | None):
    return dt.date.fromisoformat(text) if text else None


def _frame(spark, struct, rows):
    names = [f.name for f in struct.fields]
    full = [tuple(row.get(n) for n in names) for row in rows]
    return spark.createDataFrame(full, struct)


def equipment(spark):
    rows = [
        (1, "Lathe Machine A", "lathe", "Workshop Equipment", "Mechanical Workshop", "2023-01-10", "faulty"),
        (2, "Drilling Machine B", "drilling", "Workshop Equipment", "Mechanical Workshop", "2022-11-05", "at_risk"),
        (3, "Computer Lab AC Unit 1", "ac", "Computer Laboratory", "Computer Laboratory", "2021-06-15", "operational"),
        (4, "Main Water Pump", "water-pump", "Other Infrastructure", "Pump House", "2020-03-20", "operational"),
        (5, "Electrical Lab AC", "ac", "Laboratory Equipment", "Electrical Laboratory", "2022-02-01", "operational"),
    ]
    return _frame(spark, schema.EQUIPMENT, [
        dict(id=i, name=n, equipment_type=t, category=c, location=loc, installed_date=_d(inst), status=s,
             operating_hours=100.0, created_at=_ts("2023-01-01 00:00:00"))
        for i, n, t, c, loc, inst, s in rows])


def predictions(spark):
    rows = [
        (1, 1, "Healthy", "low", 1.0, "2024-02-14 11:59:59"),
        (2, 2, "Needs Monitoring", "moderate", 0.8, "2024-02-14 12:00:00"),
        (3, 1, "Needs Maintenance", "high", 0.625, "2024-03-01 23:59:59"),
        (4, 1, "Critical", "critical", 0.875, "2024-03-15 08:00:00"),
        (5, 3, "Critical", "critical", 1.0, "2024-03-15 09:00:00"),
        (6, 3, "Healthy", "low", 0.9, "2024-03-10 09:00:00"),
    ]
    return _frame(spark, schema.PREDICTIONS, [
        dict(id=i, equipment_id=e, predicted_condition=c, risk_level=r, confidence=p, created_at=_ts(t),
             temperature=60.0, vibration=1.0, voltage=220.0, operating_hours=100.0, maintenance_history="recent",
             created_by="Staff Member")
        for i, e, c, r, p, t in rows])


def maintenance_logs(spark):
    rows = [
        (1, 1, "Preventive", "scheduled", "2024-03-14", None),
        (2, 1, "Corrective", "in_progress", "2024-03-15", None),
        (3, 2, "Routine Inspection", "scheduled", "2024-03-22", None),
        (4, 3, "Preventive", "scheduled", "2024-03-23", None),
        (5, 4, "Corrective", "completed", "2024-03-01", "2024-03-14"),
        (6, 5, "Preventive", "scheduled", None, None),
    ]
    return _frame(spark, schema.MAINTENANCE_LOGS, [
        dict(id=i, equipment_id=e, maintenance_type=t, status=s, scheduled_date=_d(sd), completed_date=_d(cd),
             created_at=_ts("2024-01-01 00:00:00"))
        for i, e, t, s, sd, cd in rows])
