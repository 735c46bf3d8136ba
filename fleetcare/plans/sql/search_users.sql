-- Staff with role labels, unfiltered.
SELECT id, staff_id, full_name,
       CASE role WHEN 'admin' THEN 'Administrator' WHEN 'maintenance_staff' THEN 'Maintenance Staff'
                 WHEN 'technical_staff' THEN 'Technical Staff' ELSE role END AS role_label, status
FROM users
