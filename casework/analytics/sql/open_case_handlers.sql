SELECT case_id, personnel_id
FROM ${assignments} JOIN ${case_status} USING (case_id)
WHERE case_status = 'Open'
