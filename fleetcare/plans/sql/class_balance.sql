-- Labelled rows per exact condition.
SELECT condition, count(*) AS count FROM condition_labels GROUP BY condition
