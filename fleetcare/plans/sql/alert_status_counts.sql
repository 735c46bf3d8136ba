-- Alerts by exact status, with a total.
SELECT count(*) FILTER (WHERE status = 'open') AS open, count(*) FILTER (WHERE status = 'acknowledged') AS acknowledged,
       count(*) FILTER (WHERE status = 'resolved') AS resolved, count(*) AS total
FROM alerts
