-- Alerts whose asset exists, unfiltered.
SELECT a.id, e.name AS equipment_name, a.message, a.severity, a.status
FROM alerts a JOIN equipment e ON e.id = a.equipment_id
