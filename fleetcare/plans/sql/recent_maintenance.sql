-- The five jobs with the latest completion or scheduled date.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COALESCE(m.completed_date, m.scheduled_date) DESC NULLS LAST, m.id DESC) AS INTEGER) AS position,
       m.id, m.maintenance_type, m.scheduled_date, m.completed_date, e.name AS equipment_name,
       CASE WHEN m.status = 'completed' THEN 'Completed' WHEN m.scheduled_date < DATE '2024-04-01' THEN 'Overdue' WHEN m.scheduled_date <= DATE '2024-04-08' THEN 'Due Soon' ELSE 'Scheduled' END AS display_status
FROM maintenance_logs m JOIN equipment e ON e.id = m.equipment_id
ORDER BY COALESCE(m.completed_date, m.scheduled_date) DESC NULLS LAST, m.id DESC LIMIT 5
