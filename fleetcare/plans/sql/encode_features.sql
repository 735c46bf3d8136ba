-- Six-number feature vector and label code of each labelled reading.
SELECT id,
  CASE WHEN equipment_type IN ('ac', 'drilling', 'lathe', 'water-pump') AND maintenance_history IN ('moderate', 'overdue', 'recent')
       THEN [CAST(list_position(['ac', 'drilling', 'lathe', 'water-pump'], equipment_type) - 1 AS DOUBLE),
             temperature, vibration, voltage, operating_hours,
             CAST(list_position(['moderate', 'overdue', 'recent'], maintenance_history) - 1 AS DOUBLE)] END AS features,
  CAST(list_position(['Critical', 'Healthy', 'Needs Maintenance', 'Needs Monitoring'], condition) - 1 AS INTEGER) AS label
FROM condition_labels
