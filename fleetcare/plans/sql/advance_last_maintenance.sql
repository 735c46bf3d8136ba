-- Each asset's last maintenance date moved forward to its latest completed job.
SELECT e.id,
       CASE WHEN e.last_maintenance_date IS NULL THEN j.d WHEN j.d IS NULL THEN e.last_maintenance_date
            ELSE greatest(e.last_maintenance_date, j.d) END AS last_maintenance_date
FROM equipment e
LEFT JOIN (SELECT equipment_id, max(completed_date) AS d FROM maintenance_logs
           WHERE status = 'completed' GROUP BY equipment_id) j ON j.equipment_id = e.id
