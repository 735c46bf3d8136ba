-- Jobs by display status, no date range.
SELECT count(*) FILTER (WHERE ds = 'Scheduled') AS scheduled, count(*) FILTER (WHERE ds = 'Due Soon') AS due_soon,
       count(*) FILTER (WHERE ds = 'Overdue') AS overdue, count(*) FILTER (WHERE ds = 'Completed') AS completed
FROM (SELECT CASE WHEN m.status = 'completed' THEN 'Completed' WHEN m.scheduled_date < DATE '2024-04-01' THEN 'Overdue' WHEN m.scheduled_date <= DATE '2024-04-08' THEN 'Due Soon' ELSE 'Scheduled' END AS ds FROM maintenance_logs m) s
