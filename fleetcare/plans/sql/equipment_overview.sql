-- Every asset with its highest-id prediction and health and condition labels.
SELECT e.id, e.name, e.status, CASE e.status WHEN 'operational' THEN 'Healthy' WHEN 'at_risk' THEN 'At Risk' WHEN 'faulty' THEN 'Faulty' ELSE 'Healthy' END AS health,
       COALESCE(p.predicted_condition, 'Not assessed') AS condition,
       p.predicted_condition AS last_condition, p.risk_level AS last_risk,
       p.confidence AS last_confidence, p.created_at AT TIME ZONE 'UTC' AS last_prediction_at
FROM equipment e
LEFT JOIN predictions p ON p.id = (SELECT MAX(q.id) FROM predictions q WHERE q.equipment_id = e.id)
