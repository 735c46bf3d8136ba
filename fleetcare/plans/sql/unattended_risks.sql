-- Latest predictions that call for work, without a job planned or done since.
WITH l AS (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY id DESC) = 1)
SELECT e.id AS equipment_id, e.name, e.location, e.last_maintenance_date, l.predicted_condition, l.created_at AS predicted_at,
       CASE l.predicted_condition WHEN 'Critical' THEN 'Carry out immediate inspection' ELSE 'Schedule maintenance inspection' END AS report_action
FROM equipment e JOIN l ON l.equipment_id = e.id
WHERE l.predicted_condition IN ('Needs Maintenance', 'Critical') AND NOT EXISTS (
  SELECT 1 FROM maintenance_logs j WHERE j.equipment_id = e.id
  AND (j.status IN ('scheduled', 'in_progress') OR (j.status = 'completed' AND j.completed_date >= CAST(l.created_at AS DATE))))
