-- Each asset's prediction with the highest id.
SELECT p.equipment_id, p.id, p.predicted_condition, p.risk_level, p.confidence,
       p.created_at AT TIME ZONE 'UTC' AS created_at
FROM predictions p
WHERE p.id = (SELECT MAX(q.id) FROM predictions q WHERE q.equipment_id = p.equipment_id)
