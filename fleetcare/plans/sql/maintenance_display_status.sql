-- Display status of each job as of 2024-04-01.
SELECT m.id, CASE WHEN m.status = 'completed' THEN 'Completed' WHEN m.scheduled_date < DATE '2024-04-01' THEN 'Overdue' WHEN m.scheduled_date <= DATE '2024-04-08' THEN 'Due Soon' ELSE 'Scheduled' END AS display_status FROM maintenance_logs m
