"""Table schemas and fixed vocabularies.

Every table is read with a declared schema; nothing is inferred.  Timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _DT, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EQUIPMENT = _struct(
    ("id", _L), ("name", _S), ("equipment_type", _S), ("category", _S), ("location", _S),
    ("status", _S), ("operating_hours", _D), ("installed_date", _DT),
    ("last_maintenance_date", _DT), ("created_at", _TS),
)
USERS = _struct(
    ("id", _L), ("staff_id", _S), ("full_name", _S), ("email", _S), ("role", _S),
    ("status", _S), ("created_at", _TS),
)
PREDICTIONS = _struct(
    ("id", _L), ("equipment_id", _L), ("temperature", _D), ("vibration", _D), ("voltage", _D),
    ("operating_hours", _D), ("maintenance_history", _S), ("predicted_condition", _S),
    ("risk_level", _S), ("confidence", _D), ("created_by", _S), ("created_at", _TS),
)
ALERTS = _struct(
    ("id", _L), ("equipment_id", _L), ("message", _S), ("severity", _S), ("status", _S),
    ("created_at", _TS), ("resolved_at", _TS),
)
MAINTENANCE_LOGS = _struct(
    ("id", _L), ("equipment_id", _L), ("maintenance_type", _S), ("description", _S),
    ("technician", _S), ("status", _S), ("scheduled_date", _DT), ("completed_date", _DT),
    ("created_by", _S), ("created_at", _TS),
)
SENSOR_READINGS = _struct(
    ("id", _L), ("equipment_id", _L), ("temperature", _D), ("vibration", _D), ("voltage", _D),
    ("operating_hours", _D), ("recorded_at", _TS),
)
CONDITION_LABELS = _struct(
    ("id", _L), ("equipment_type", _S), ("temperature", _D), ("vibration", _D), ("voltage", _D),
    ("operating_hours", _D), ("maintenance_history", _S), ("condition", _S), ("inspected_at", _TS),
)
READING_BATCHES = _struct(
    ("seq", _L), ("equipment_id", _S), ("equipment_type", _S), ("temperature", _S),
    ("vibration", _S), ("voltage", _S), ("operating_hours", _S), ("maintenance_history", _S),
    ("recorded_at", _TS), ("received_at", _TS), ("submitted_by", _S),
)
EQUIPMENT_REQUESTS = _struct(
    ("seq", _L), ("name", _S), ("equipment_type", _S), ("category", _S), ("location", _S),
    ("status", _S), ("operating_hours", _S), ("installed_date", _S), ("last_maintenance_date", _S),
    ("temperature", _S), ("vibration", _S), ("voltage", _S), ("received_at", _TS),
)
MAINTENANCE_REQUESTS = _struct(
    ("seq", _L), ("equipment_id", _S), ("maintenance_type", _S), ("scheduled_date", _S),
    ("status", _S), ("description", _S), ("technician", _S), ("submitted_by", _S),
    ("received_at", _TS),
)
USER_REQUESTS = _struct(
    ("seq", _L), ("staff_id", _S), ("full_name", _S), ("email", _S), ("role", _S),
    ("status", _S), ("received_at", _TS),
)
PATCHES = _struct(
    ("seq", _L), ("target", _S), ("record_id", _L), ("body", _S), ("actor_id", _L),
    ("received_at", _TS),
)
DELETIONS = _struct(
    ("seq", _L), ("target", _S), ("record_id", _L), ("actor_id", _L), ("received_at", _TS),
)

TABLES: dict[str, T.StructType] = {
    "equipment": EQUIPMENT,
    "users": USERS,
    "predictions": PREDICTIONS,
    "alerts": ALERTS,
    "maintenance_logs": MAINTENANCE_LOGS,
    "sensor_readings": SENSOR_READINGS,
    "condition_labels": CONDITION_LABELS,
    "reading_batches": READING_BATCHES,
    "equipment_requests": EQUIPMENT_REQUESTS,
    "maintenance_requests": MAINTENANCE_REQUESTS,
    "user_requests": USER_REQUESTS,
    "patches": PATCHES,
    "deletions": DELETIONS,
}

# Equipment types accepted by validation, in the order messages list them.
EQUIPMENT_TYPES = ["lathe", "drilling", "ac", "water-pump"]
# Maintenance history values a reading may carry.
MAINTENANCE_HISTORY = ["recent", "moderate", "overdue"]
# Conditions the model predicts, from best to worst.
CONDITIONS = ["Healthy", "Needs Monitoring", "Needs Maintenance", "Critical"]
# Stored equipment statuses.
EQUIPMENT_STATUSES = ["operational", "at_risk", "faulty"]
# Stored maintenance job statuses.
JOB_STATUSES = ["scheduled", "in_progress", "completed"]
# Alert statuses.
ALERT_STATUSES = ["open", "acknowledged", "resolved"]
# Staff roles and account statuses.
ROLES = ["admin", "maintenance_staff", "technical_staff"]
USER_STATUSES = ["active", "inactive"]

# Per condition: risk level, risk label, resulting equipment status, recommendation, report action.
CONDITION_OUTCOMES = {
    "Healthy": ("low", "Low", "operational",
                "Equipment condition appears normal. Continue routine monitoring.",
                "Continue routine monitoring"),
    "Needs Monitoring": ("moderate", "Medium", "at_risk",
                         "Keep monitoring this equipment and re-check the readings soon.",
                         "Keep monitoring and re-check the readings soon"),
    "Needs Maintenance": ("high", "High", "at_risk",
                          "Schedule maintenance and continue monitoring equipment condition.",
                          "Schedule maintenance inspection"),
    "Critical": ("critical", "Critical", "faulty",
                 "Immediate maintenance inspection is recommended.",
                 "Carry out immediate inspection"),
}
# What an unknown condition maps to: risk, risk label, equipment status, recommendation, action.
UNKNOWN_CONDITION_OUTCOME = ("moderate", "Medium", "at_risk", "", "")

# Health word shown for each stored equipment status; any other status reads as Healthy.
HEALTH_BY_STATUS = {"operational": "Healthy", "at_risk": "At Risk", "faulty": "Faulty"}

# Display names of staff roles; other roles show as stored.
ROLE_LABELS = {
    "admin": "Administrator",
    "maintenance_staff": "Maintenance Staff",
    "technical_staff": "Technical Staff",
}

# Display names of equipment types; other types show as stored.
TYPE_LABELS = {
    "lathe": "Lathe machine",
    "drilling": "Drilling machine",
    "ac": "Air conditioner (AC)",
    "water-pump": "Water pump",
}

# Column defaults a new row takes when a value is not supplied (created_at defaults to the clock).
DEFAULTS = {
    "users": {"role": "maintenance_staff", "status": "active"},
    "equipment": {"status": "operational", "operating_hours": 0.0},
    "maintenance_logs": {"status": "scheduled"},
    "alerts": {"status": "open"},
}

# Model encodings: codes are positions in these alphabetical lists.
TYPE_CODES = ["ac", "drilling", "lathe", "water-pump"]
HISTORY_CODES = ["moderate", "overdue", "recent"]
LABEL_CODES = ["Critical", "Healthy", "Needs Maintenance", "Needs Monitoring"]

# Days ahead within which a scheduled job counts as due soon.
DUE_SOON_DAYS = 7
# Default report clock: the day after the data's activity window.
DEFAULT_AS_OF = "2024-04-01 00:00:00"
