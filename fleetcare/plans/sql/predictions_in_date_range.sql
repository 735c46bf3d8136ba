-- All predictions (no date bounds).
SELECT id, equipment_id, predicted_condition, risk_level, confidence, created_at AT TIME ZONE 'UTC' AS created_at
FROM predictions
