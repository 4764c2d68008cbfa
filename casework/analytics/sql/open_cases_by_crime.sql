SELECT case_id, case_status, crime_type
FROM ${case_status} JOIN ${case_crimes} USING (case_id)
WHERE case_status = 'Open' AND crime_type IN ('robbery', 'assault', 'burglary')
