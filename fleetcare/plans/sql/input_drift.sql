-- Largest difference between running shares of numbers; half the summed differences between shares of texts.
WITH r AS (
  SELECT e.equipment_type, p.temperature, p.vibration, p.voltage, p.operating_hours, p.maintenance_history
  FROM predictions p JOIN equipment e ON e.id = p.equipment_id WHERE p.created_at >= TIMESTAMP '2024-03-02 00:00:00'),
rows_ AS (
  SELECT 1 AS a, 0 AS b, equipment_type, temperature, vibration, voltage, operating_hours, maintenance_history FROM condition_labels
  UNION ALL SELECT 0, 1, * FROM r),
n AS (SELECT sum(a) AS na, sum(b) AS nb FROM rows_),
long_ AS (
  SELECT a, b, unnest(['temperature', 'vibration', 'voltage', 'operating_hours']) AS feature,
         unnest([temperature, vibration, voltage, operating_hours]) AS x FROM rows_),
shares AS (
  SELECT feature, abs(sum(a) OVER w / na - sum(b) OVER w / nb) AS apart FROM long_, n
  WINDOW w AS (PARTITION BY feature ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
texts AS (
  SELECT feature, t, abs(sum(a) / any_value(na) - sum(b) / any_value(nb)) AS apart
  FROM (SELECT a, b, unnest(['equipment_type', 'maintenance_history']) AS feature,
               unnest([equipment_type, maintenance_history]) AS t FROM rows_), n GROUP BY feature, t)
SELECT feature, CAST(na AS BIGINT) AS labelled_rows, CAST(nb AS BIGINT) AS recent_rows, drift
FROM (SELECT feature, max(apart) AS drift FROM shares GROUP BY feature
      UNION ALL SELECT feature, sum(apart) / 2 FROM texts GROUP BY feature), n
