-- Assets per condition of their latest prediction, always four rows.
WITH latest AS (
  SELECT p.predicted_condition FROM predictions p
  WHERE p.id = (SELECT MAX(q.id) FROM predictions q WHERE q.equipment_id = p.equipment_id)
), k(predicted_condition, risk_level) AS (
  VALUES ('Healthy', 'low'), ('Needs Monitoring', 'moderate'), ('Needs Maintenance', 'high'), ('Critical', 'critical')
)
SELECT k.predicted_condition, k.risk_level,
       (SELECT count(*) FROM latest l WHERE l.predicted_condition = k.predicted_condition) AS equipment_count
FROM k
