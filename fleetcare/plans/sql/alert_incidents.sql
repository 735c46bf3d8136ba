-- A pause of more than 24 hours begins a new incident of an asset.
WITH a AS (
  SELECT *, lag(created_at) OVER (PARTITION BY equipment_id ORDER BY created_at, id) AS previous FROM alerts),
s AS (
  SELECT *, sum(CASE WHEN previous IS NULL OR created_at > previous + INTERVAL 24 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY equipment_id ORDER BY created_at, id) AS incident FROM a)
SELECT equipment_id, min(created_at) AS started_at, max(created_at) AS last_alert_at, count(*) AS alert_count,
       count(*) FILTER (status = 'open') AS open_count,
       CASE WHEN bool_or(severity = 'critical') THEN 'critical' WHEN bool_or(severity = 'high') THEN 'high'
            WHEN bool_or(severity = 'medium') THEN 'medium' WHEN bool_or(severity = 'low') THEN 'low' END AS worst_severity,
       CASE WHEN count(*) FILTER (status = 'resolved') = count(*) THEN max(resolved_at) END AS resolved_at
FROM s GROUP BY equipment_id, incident
