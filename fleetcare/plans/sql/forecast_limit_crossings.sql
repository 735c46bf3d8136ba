-- Least-squares trend of each asset's measures over 30 days, and when it reaches the measure's limit.
WITH v AS (UNPIVOT (SELECT equipment_id, epoch_us(created_at) / 86400e6 - epoch_us(TIMESTAMP '2024-04-01') / 86400e6 AS t, temperature, vibration,
                           abs(voltage - 220) / 220 * 100 AS voltage_deviation
                    FROM predictions WHERE created_at >= TIMESTAMP '2024-03-02' AND created_at < TIMESTAMP '2024-04-01')
           ON temperature, vibration, voltage_deviation INTO NAME measure VALUE value),
f AS (SELECT equipment_id, measure, count(*) AS reading_count, min(t) < max(t) AS spans, min(value) AS low, max(value) AS high,
             regr_slope(value, t) AS slope, regr_intercept(value, t) AS now FROM v WHERE isfinite(value) GROUP BY ALL HAVING count(*) >= 10),
l AS (SELECT equipment_id, measure, reading_count, CASE WHEN spans THEN CASE WHEN low = high THEN 0 ELSE slope END END AS slope_per_day,
             CASE WHEN spans THEN CASE WHEN low = high THEN low ELSE now END END AS level,
             CASE measure WHEN 'temperature' THEN 85 WHEN 'vibration' THEN 4 ELSE 15 END AS top FROM f)
SELECT equipment_id, measure, reading_count, slope_per_day, level,
       CASE WHEN level >= top THEN 0 WHEN slope_per_day > 0 AND (top - level) / slope_per_day <= 90 THEN (top - level) / slope_per_day END AS days_left FROM l
