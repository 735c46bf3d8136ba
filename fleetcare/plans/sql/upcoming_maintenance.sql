-- The next five unfinished jobs.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY m.scheduled_date ASC NULLS LAST, m.id) AS INTEGER) AS position,
       m.id, e.name AS equipment_name, m.maintenance_type, m.scheduled_date, CASE WHEN m.status = 'completed' THEN 'Completed' WHEN m.scheduled_date < DATE '2024-04-01' THEN 'Overdue' WHEN m.scheduled_date <= DATE '2024-04-08' THEN 'Due Soon' ELSE 'Scheduled' END AS display_status
FROM maintenance_logs m JOIN equipment e ON e.id = m.equipment_id
WHERE m.status <> 'completed'
ORDER BY m.scheduled_date ASC NULLS LAST, m.id LIMIT 5
