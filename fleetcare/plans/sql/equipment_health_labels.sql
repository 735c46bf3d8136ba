-- Health word of each asset's status and its latest assessed condition.
SELECT e.id, CASE e.status WHEN 'operational' THEN 'Healthy' WHEN 'at_risk' THEN 'At Risk' WHEN 'faulty' THEN 'Faulty' ELSE 'Healthy' END AS health, COALESCE(p.predicted_condition, 'Not assessed') AS condition
FROM equipment e
LEFT JOIN predictions p ON p.id = (SELECT MAX(q.id) FROM predictions q WHERE q.equipment_id = e.id)
