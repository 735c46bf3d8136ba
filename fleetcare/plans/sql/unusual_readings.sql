-- Each reading against all readings of its asset in the 30 days before its day.
WITH p AS (SELECT *, CAST(created_at AS DATE) AS day FROM predictions),
b AS (
  SELECT p.id, p.equipment_id, count(o.id) AS n, p.temperature, p.vibration, p.voltage,
         avg(o.temperature) AS tm, CASE WHEN min(o.temperature) = max(o.temperature) THEN 0 ELSE stddev_samp(o.temperature) END AS ts,
         avg(o.vibration) AS im, CASE WHEN min(o.vibration) = max(o.vibration) THEN 0 ELSE stddev_samp(o.vibration) END AS vs,
         avg(o.voltage) AS om, CASE WHEN min(o.voltage) = max(o.voltage) THEN 0 ELSE stddev_samp(o.voltage) END AS os
  FROM p LEFT JOIN p o ON o.equipment_id = p.equipment_id AND o.day BETWEEN p.day - 30 AND p.day - 1
  GROUP BY p.id, p.equipment_id, p.temperature, p.vibration, p.voltage)
SELECT id, equipment_id, n AS baseline_count,
       CASE WHEN n >= 10 THEN tm END AS temperature_mean, CASE WHEN n >= 10 THEN ts END AS temperature_spread,
       CASE WHEN n >= 10 THEN im END AS vibration_mean, CASE WHEN n >= 10 THEN vs END AS vibration_spread,
       CASE WHEN n >= 10 THEN om END AS voltage_mean, CASE WHEN n >= 10 THEN os END AS voltage_spread,
       n >= 10 AND ((ts > 0 AND abs(temperature - tm) > 3 * ts) OR (vs > 0 AND abs(vibration - im) > 3 * vs)
                    OR (os > 0 AND abs(voltage - om) > 3 * os)) AS unusual
FROM b
