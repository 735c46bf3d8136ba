-- Jobs whose asset exists with asset details, newest scheduled date first.
SELECT ROW_NUMBER() OVER (ORDER BY m.scheduled_date DESC NULLS LAST, m.id DESC) AS position,
       m.id, m.equipment_id, e.name AS equipment_name, e.category, e.location AS equipment_location,
       m.maintenance_type, m.technician, m.status, m.scheduled_date, m.completed_date,
       CASE WHEN m.status = 'completed' THEN 'Completed' WHEN m.scheduled_date < DATE '2024-04-01' THEN 'Overdue' WHEN m.scheduled_date <= DATE '2024-04-08' THEN 'Due Soon' ELSE 'Scheduled' END AS display_status
FROM maintenance_logs m JOIN equipment e ON e.id = m.equipment_id
