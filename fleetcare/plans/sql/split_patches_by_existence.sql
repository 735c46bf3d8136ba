-- Whether each patch names an existing row of its target table.
SELECT seq, target, record_id,
  CASE target
    WHEN 'equipment' THEN EXISTS (SELECT 1 FROM equipment x WHERE x.id = p.record_id)
    WHEN 'maintenance' THEN EXISTS (SELECT 1 FROM maintenance_logs x WHERE x.id = p.record_id)
    WHEN 'alert' THEN EXISTS (SELECT 1 FROM alerts x WHERE x.id = p.record_id)
    WHEN 'user' THEN EXISTS (SELECT 1 FROM users x WHERE x.id = p.record_id)
    ELSE false END AS found
FROM patches p
