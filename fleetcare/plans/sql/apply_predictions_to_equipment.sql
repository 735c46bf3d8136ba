-- Each asset's status and hours from its highest-id prediction.
SELECT e.id, e.name,
       CASE WHEN p.id IS NULL THEN e.status
            WHEN p.predicted_condition = 'Healthy' THEN 'operational'
            WHEN p.predicted_condition = 'Critical' THEN 'faulty' ELSE 'at_risk' END AS status,
       CASE WHEN p.id IS NULL THEN e.operating_hours ELSE p.operating_hours END AS operating_hours,
       p.id AS last_prediction_id
FROM equipment e
LEFT JOIN predictions p ON p.id = (SELECT MAX(q.id) FROM predictions q WHERE q.equipment_id = e.id)
