-- Runs of consecutive same-condition predictions (by id) per asset.
WITH p AS (
  SELECT id, equipment_id, predicted_condition, created_at AT TIME ZONE 'UTC' AS created_at,
         CASE WHEN lag(predicted_condition) OVER (PARTITION BY equipment_id ORDER BY id)
                   IS DISTINCT FROM predicted_condition THEN 1 ELSE 0 END AS starts
  FROM predictions
), r AS (
  SELECT *, sum(starts) OVER (PARTITION BY equipment_id ORDER BY id) AS run FROM p
)
SELECT equipment_id, CAST(run AS BIGINT) AS run, min(predicted_condition) AS predicted_condition,
       min(id) AS first_prediction_id, max(id) AS last_prediction_id,
       arg_min(created_at, id) AS started_at, arg_max(created_at, id) AS ended_at,
       count(*) AS predictions
FROM r GROUP BY equipment_id, run
