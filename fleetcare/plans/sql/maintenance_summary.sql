-- Jobs whose asset exists per asset category and stored status.
SELECT e.category, m.status, count(*) AS count
FROM maintenance_logs m JOIN equipment e ON e.id = m.equipment_id
GROUP BY e.category, m.status
