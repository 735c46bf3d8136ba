-- Outcome of each prediction's condition.
SELECT id,
  CASE predicted_condition WHEN 'Healthy' THEN 'low' WHEN 'Needs Monitoring' THEN 'moderate'
       WHEN 'Needs Maintenance' THEN 'high' WHEN 'Critical' THEN 'critical' ELSE 'moderate' END AS risk_level,
  CASE predicted_condition WHEN 'Healthy' THEN 'Low' WHEN 'Needs Monitoring' THEN 'Medium'
       WHEN 'Needs Maintenance' THEN 'High' WHEN 'Critical' THEN 'Critical' ELSE 'Medium' END AS risk_label,
  CASE predicted_condition WHEN 'Healthy' THEN 'operational' WHEN 'Critical' THEN 'faulty' ELSE 'at_risk' END AS equipment_status,
  CASE predicted_condition
       WHEN 'Healthy' THEN 'Equipment condition appears normal. Continue routine monitoring.'
       WHEN 'Needs Monitoring' THEN 'Keep monitoring this equipment and re-check the readings soon.'
       WHEN 'Needs Maintenance' THEN 'Schedule maintenance and continue monitoring equipment condition.'
       WHEN 'Critical' THEN 'Immediate maintenance inspection is recommended.' ELSE '' END AS recommendation,
  CASE predicted_condition
       WHEN 'Healthy' THEN 'Continue routine monitoring'
       WHEN 'Needs Monitoring' THEN 'Keep monitoring and re-check the readings soon'
       WHEN 'Needs Maintenance' THEN 'Schedule maintenance inspection'
       WHEN 'Critical' THEN 'Carry out immediate inspection' ELSE '' END AS report_action
FROM predictions
