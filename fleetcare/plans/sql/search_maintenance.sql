-- Jobs whose asset exists, unfiltered.
SELECT m.id, e.name AS equipment_name, m.technician, m.maintenance_type, CASE WHEN m.status = 'completed' THEN 'Completed' WHEN m.scheduled_date < DATE '2024-04-01' THEN 'Overdue' WHEN m.scheduled_date <= DATE '2024-04-08' THEN 'Due Soon' ELSE 'Scheduled' END AS display_status
FROM maintenance_logs m JOIN equipment e ON e.id = m.equipment_id
