-- Assets by exact stored status.
SELECT count(*) FILTER (WHERE status = 'operational') AS healthy,
       count(*) FILTER (WHERE status = 'at_risk') AS at_risk,
       count(*) FILTER (WHERE status = 'faulty') AS faulty
FROM equipment
