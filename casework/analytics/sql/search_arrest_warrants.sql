SELECT issue_date, exp_date, case_id, open_date, warrant_id, warrant_type, case_status
FROM warrant JOIN ${case_status} USING (case_id)
WHERE regexp_matches(lower(warrant_type), 'search|arrest')
