-- Per asset and UTC day: reading count, min/mean/max of three sensors, hours of the last reading.
SELECT equipment_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS readings,
       min(temperature) AS temperature_min, avg(temperature) AS temperature_mean, max(temperature) AS temperature_max,
       min(vibration) AS vibration_min, avg(vibration) AS vibration_mean, max(vibration) AS vibration_max,
       min(voltage) AS voltage_min, avg(voltage) AS voltage_mean, max(voltage) AS voltage_max,
       arg_max(operating_hours, (created_at, id)) AS operating_hours_last
FROM predictions
GROUP BY 1, 2
