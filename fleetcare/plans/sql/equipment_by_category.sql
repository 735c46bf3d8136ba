-- Assets per exact category.
SELECT category, count(*) AS count FROM equipment GROUP BY category
