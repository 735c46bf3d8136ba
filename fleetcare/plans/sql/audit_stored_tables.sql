-- One row for each rule: values under it, and those that break it.
SELECT 'predictions' AS table_name, 'equipment_id' AS column_name, 'reference' AS rule, count(equipment_id) AS checked, count(*) FILTER (equipment_id NOT IN (SELECT id FROM equipment)) AS broken FROM predictions
UNION ALL SELECT 'alerts' AS table_name, 'equipment_id' AS column_name, 'reference' AS rule, count(equipment_id) AS checked, count(*) FILTER (equipment_id NOT IN (SELECT id FROM equipment)) AS broken FROM alerts
UNION ALL SELECT 'maintenance_logs' AS table_name, 'equipment_id' AS column_name, 'reference' AS rule, count(equipment_id) AS checked, count(*) FILTER (equipment_id NOT IN (SELECT id FROM equipment)) AS broken FROM maintenance_logs
UNION ALL SELECT 'users' AS table_name, 'staff_id' AS column_name, 'unique' AS rule, count(staff_id) AS checked, count(*) FILTER (lower(staff_id) IN (SELECT lower(staff_id) FROM users GROUP BY ALL HAVING count(*) > 1)) AS broken FROM users
UNION ALL SELECT 'equipment' AS table_name, 'equipment_type' AS column_name, 'vocabulary' AS rule, count(equipment_type) AS checked, count(*) FILTER (equipment_type NOT IN ('lathe', 'drilling', 'ac', 'water-pump')) AS broken FROM equipment
UNION ALL SELECT 'equipment' AS table_name, 'status' AS column_name, 'vocabulary' AS rule, count(status) AS checked, count(*) FILTER (status NOT IN ('operational', 'at_risk', 'faulty')) AS broken FROM equipment
UNION ALL SELECT 'predictions' AS table_name, 'maintenance_history' AS column_name, 'vocabulary' AS rule, count(maintenance_history) AS checked, count(*) FILTER (maintenance_history NOT IN ('recent', 'moderate', 'overdue')) AS broken FROM predictions
UNION ALL SELECT 'maintenance_logs' AS table_name, 'status' AS column_name, 'vocabulary' AS rule, count(status) AS checked, count(*) FILTER (status NOT IN ('scheduled', 'in_progress', 'completed')) AS broken FROM maintenance_logs
UNION ALL SELECT 'alerts' AS table_name, 'status' AS column_name, 'vocabulary' AS rule, count(status) AS checked, count(*) FILTER (status NOT IN ('open', 'acknowledged', 'resolved')) AS broken FROM alerts
UNION ALL SELECT 'users' AS table_name, 'role' AS column_name, 'vocabulary' AS rule, count(role) AS checked, count(*) FILTER (role NOT IN ('admin', 'maintenance_staff', 'technical_staff')) AS broken FROM users
UNION ALL SELECT 'users' AS table_name, 'status' AS column_name, 'vocabulary' AS rule, count(status) AS checked, count(*) FILTER (status NOT IN ('active', 'inactive')) AS broken FROM users
UNION ALL SELECT 'equipment' AS table_name, 'name' AS column_name, 'length' AS rule, count(name) AS checked, count(*) FILTER (length(name) > 120) AS broken FROM equipment
UNION ALL SELECT 'equipment' AS table_name, 'category' AS column_name, 'length' AS rule, count(category) AS checked, count(*) FILTER (length(category) > 50) AS broken FROM equipment
UNION ALL SELECT 'equipment' AS table_name, 'location' AS column_name, 'length' AS rule, count(location) AS checked, count(*) FILTER (length(location) > 120) AS broken FROM equipment
UNION ALL SELECT 'users' AS table_name, 'staff_id' AS column_name, 'length' AS rule, count(staff_id) AS checked, count(*) FILTER (length(staff_id) > 50) AS broken FROM users
UNION ALL SELECT 'users' AS table_name, 'full_name' AS column_name, 'length' AS rule, count(full_name) AS checked, count(*) FILTER (length(full_name) > 100) AS broken FROM users
UNION ALL SELECT 'users' AS table_name, 'email' AS column_name, 'length' AS rule, count(email) AS checked, count(*) FILTER (length(email) > 120) AS broken FROM users
UNION ALL SELECT 'maintenance_logs' AS table_name, 'maintenance_type' AS column_name, 'length' AS rule, count(maintenance_type) AS checked, count(*) FILTER (length(maintenance_type) > 50) AS broken FROM maintenance_logs
UNION ALL SELECT 'maintenance_logs' AS table_name, 'technician' AS column_name, 'length' AS rule, count(technician) AS checked, count(*) FILTER (length(technician) > 120) AS broken FROM maintenance_logs
