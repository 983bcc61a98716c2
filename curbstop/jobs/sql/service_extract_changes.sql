-- uses: services_by_day
SELECT if(first_day = DATE '2024-01-15', 'leaves', 'enters') AS direction, * EXCLUDE (first_day, last_day)
FROM (SELECT * EXCLUDE (as_of), min(as_of) AS first_day, max(as_of) AS last_day FROM services_by_day GROUP BY ALL)
WHERE first_day = last_day
