-- The 100 highest-id predictions whose asset exists, with asset details.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.id DESC) AS INTEGER) AS position, p.id, p.equipment_id,
       e.name AS equipment_name, e.location AS equipment_location, e.equipment_type,
       p.predicted_condition, p.risk_level, p.confidence, p.created_at AT TIME ZONE 'UTC' AS created_at
FROM predictions p JOIN equipment e ON e.id = p.equipment_id
ORDER BY p.id DESC LIMIT 100
