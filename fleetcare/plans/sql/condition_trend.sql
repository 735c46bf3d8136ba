-- Predictions from 30 days before 2024-04-01 on, per UTC day and condition.
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, predicted_condition, count(*) AS count
FROM predictions WHERE created_at >= TIMESTAMPTZ '2024-03-02 00:00:00+00'
GROUP BY 1, 2
