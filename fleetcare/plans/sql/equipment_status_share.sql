-- Status counts as whole percentages (halves up) of their sum.
WITH c AS (
  SELECT count(*) FILTER (WHERE status = 'operational') AS h,
         count(*) FILTER (WHERE status = 'at_risk') AS r,
         count(*) FILTER (WHERE status = 'faulty') AS f
  FROM equipment
), t AS (SELECT h, r, f, greatest(h + r + f, 1) AS n FROM c)
SELECT CAST(floor(h / n * 100 + 0.5) AS BIGINT) AS healthy_pct,
       CAST(floor(r / n * 100 + 0.5) AS BIGINT) AS at_risk_pct,
       CAST(floor(f / n * 100 + 0.5) AS BIGINT) AS faulty_pct
FROM t
