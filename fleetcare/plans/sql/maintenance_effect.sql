-- Conditions just before and just after each completed job, looked up job by job.
WITH m AS (
  SELECT id, equipment_id, maintenance_type, completed_date,
         (SELECT arg_max(predicted_condition, p.id) FROM predictions p
          WHERE p.equipment_id = j.equipment_id AND CAST(p.created_at AS DATE) < j.completed_date) AS condition_before,
         (SELECT arg_min(predicted_condition, p.id) FROM predictions p
          WHERE p.equipment_id = j.equipment_id AND CAST(p.created_at AS DATE) > j.completed_date) AS condition_after
  FROM maintenance_logs j WHERE status = 'completed' AND completed_date IS NOT NULL),
o AS (SELECT *, ['Healthy', 'Needs Monitoring', 'Needs Maintenance', 'Critical'] AS known FROM m)
SELECT id, equipment_id, maintenance_type, completed_date, condition_before, condition_after,
       CASE WHEN NOT list_contains(known, condition_before) OR NOT list_contains(known, condition_after) THEN NULL
            WHEN list_position(known, condition_after) < list_position(known, condition_before) THEN 'improved'
            WHEN list_position(known, condition_after) > list_position(known, condition_before) THEN 'worsened'
            WHEN condition_after = condition_before THEN 'unchanged' END AS effect
FROM o
