SELECT DISTINCT row_id, batch_id, case_id,
       if(case_status = 'Open', NULL, 'Cannot issue warrant for non-Open case.') AS reject_reason
FROM intake_rows LEFT JOIN ${case_status} USING (case_id)
WHERE table_name = 'warrant'
