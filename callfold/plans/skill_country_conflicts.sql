-- Queue keys occurring more than once in the queue-country table.
SELECT sagg, count(*) AS n_rows, count(DISTINCT country) AS n_countries
FROM skill_country
WHERE sagg IS NOT NULL
GROUP BY sagg
HAVING count(*) > 1
