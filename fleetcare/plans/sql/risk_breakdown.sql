-- Predictions from 30 days before 2024-04-01 on, per risk level.
SELECT risk_level, count(*) AS count FROM predictions
WHERE created_at >= TIMESTAMPTZ '2024-03-02 00:00:00+00'
GROUP BY risk_level
