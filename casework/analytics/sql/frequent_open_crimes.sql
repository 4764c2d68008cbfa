SELECT crime_type, count(*) AS number_of_cases
FROM ${case_status} JOIN ${case_crimes} USING (case_id)
WHERE case_status = 'Open'
GROUP BY crime_type
HAVING number_of_cases > 3
