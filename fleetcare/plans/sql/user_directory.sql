-- Staff accounts without credentials, by id.
SELECT ROW_NUMBER() OVER (ORDER BY id) AS position, id, staff_id, full_name, email, role, status,
       created_at AT TIME ZONE 'UTC' AS created_at
FROM users
