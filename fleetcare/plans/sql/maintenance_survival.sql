-- Kaplan-Meier estimate of staying out of critical condition, by type of maintenance.
WITH p AS (SELECT equipment_id, predicted_condition, CAST(created_at AS DATE) AS day FROM predictions WHERE created_at < TIMESTAMP '2024-04-01'),
s AS (SELECT row_number() OVER () AS spell, equipment_id, maintenance_type, completed_date AS day FROM maintenance_logs
      WHERE status = 'completed' AND completed_date < DATE '2024-04-01' AND completed_date >= (SELECT min(day) FROM p)),
e AS (SELECT s.*, (SELECT min(p.day) FROM p WHERE p.equipment_id = s.equipment_id AND p.day > s.day AND p.predicted_condition = 'Critical') AS relapse,
             (SELECT min(n.day) FROM s n WHERE n.equipment_id = s.equipment_id AND n.day > s.day) AS next_work FROM s),
l AS (SELECT maintenance_type, relapse IS NOT NULL AND (next_work IS NULL OR relapse <= next_work) AS relapsed,
             date_diff('day', day, CASE WHEN relapse IS NOT NULL AND (next_work IS NULL OR relapse <= next_work) THEN relapse
                                        ELSE coalesce(next_work, DATE '2024-03-31') END) AS days FROM e),
r AS (SELECT maintenance_type, days, count(*) AS relapses FROM l WHERE relapsed GROUP BY ALL),
a AS (SELECT r.*, (SELECT count(*) FROM l WHERE l.maintenance_type IS NOT DISTINCT FROM r.maintenance_type AND l.days >= r.days) AS at_risk FROM r)
SELECT maintenance_type, CAST(days AS INTEGER) AS days, at_risk, relapses,
       product(1 - relapses / at_risk) OVER (PARTITION BY maintenance_type ORDER BY days) AS surviving FROM a
