WITH firsts AS (SELECT case_id, min(issue_date) AS first_warrant_date FROM warrant GROUP BY case_id)
SELECT case_id, crime_type, first_warrant_date, min(collection_date) AS first_evidence_date
FROM firsts JOIN evidence_items USING (case_id) JOIN ${case_crimes} USING (case_id)
WHERE collection_date > first_warrant_date
GROUP BY ALL
