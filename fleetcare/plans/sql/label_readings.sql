-- Threshold score and condition of each prediction's readings.
WITH s AS (
  SELECT id,
    (CASE WHEN temperature > 85 THEN 2 WHEN temperature > 70 THEN 1 ELSE 0 END)
  + (CASE WHEN vibration > 4 THEN 2 WHEN vibration > 2 THEN 1 ELSE 0 END)
  + (CASE WHEN abs(voltage - 220) / 220 * 100 > 15 THEN 2 WHEN abs(voltage - 220) / 220 * 100 > 7 THEN 1 ELSE 0 END)
  + (CASE WHEN operating_hours > 8000 THEN 2 WHEN operating_hours > 4000 THEN 1 ELSE 0 END)
  + (CASE maintenance_history WHEN 'moderate' THEN 1 WHEN 'overdue' THEN 3 ELSE 0 END) AS score
  FROM predictions
)
SELECT id, CAST(score AS INTEGER) AS score,
       CASE WHEN score <= 2 THEN 'Healthy' WHEN score <= 4 THEN 'Needs Monitoring'
            WHEN score <= 7 THEN 'Needs Maintenance' ELSE 'Critical' END AS condition
FROM s
