SELECT case_id
FROM case_record JOIN chain_of_custody USING (case_id)
WHERE close_date - open_date >= 30
GROUP BY case_id
HAVING count(DISTINCT custody_id) > 1
