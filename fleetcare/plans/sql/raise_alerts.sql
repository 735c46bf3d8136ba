-- One open alert per high or critical prediction.
SELECT id AS prediction_id, equipment_id,
       'Prediction flagged ' || predicted_condition || ' (confidence ' || CAST(CAST(round_even(confidence * 100, 0) AS INTEGER) AS VARCHAR) || '%)' AS message,
       risk_level AS severity, 'open' AS status, created_at AT TIME ZONE 'UTC' AS created_at, NULL::TIMESTAMP AS resolved_at
FROM predictions WHERE risk_level IN ('high', 'critical')
