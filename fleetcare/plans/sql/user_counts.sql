-- Staff counts.
SELECT count(*) AS total, count(*) FILTER (WHERE role = 'admin') AS administrators,
       count(*) FILTER (WHERE role IS DISTINCT FROM 'admin') AS staff,
       count(*) FILTER (WHERE status = 'active') AS active
FROM users
