-- Balanced weight per condition.
WITH c AS (SELECT condition, count(*) AS rows FROM condition_labels GROUP BY condition)
SELECT condition, rows,
       (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight
FROM c
