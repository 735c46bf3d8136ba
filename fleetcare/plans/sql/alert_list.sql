-- Alerts whose asset exists, newest first.
SELECT ROW_NUMBER() OVER (ORDER BY a.created_at DESC, a.id DESC) AS position, a.id, a.equipment_id,
       e.name AS equipment_name, e.location AS equipment_location, a.message, a.severity, a.status,
       a.created_at AT TIME ZONE 'UTC' AS created_at, a.resolved_at AT TIME ZONE 'UTC' AS resolved_at
FROM alerts a JOIN equipment e ON e.id = a.equipment_id
