-- Whole-table counts behind the activity feed.
SELECT (SELECT count(*) FROM predictions) AS predictions, (SELECT count(*) FROM maintenance_logs) AS maintenance,
       (SELECT count(*) FROM users) AS users,
       (SELECT count(*) FROM predictions) + (SELECT count(*) FROM maintenance_logs) + (SELECT count(*) FROM users) AS total
