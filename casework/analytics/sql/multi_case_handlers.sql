SELECT personnel_id, count(*) AS count_of_cases
FROM ${open_case_handlers}
GROUP BY personnel_id
HAVING count_of_cases > 1
