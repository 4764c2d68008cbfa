SELECT case_id FROM case_record
EXCEPT
SELECT case_id FROM evidence_items ANTI JOIN lab_analysis USING (evidence_id, case_id)
EXCEPT
SELECT case_id
FROM lab_analysis
SEMI JOIN evidence_items USING (evidence_id, case_id)
SEMI JOIN (FROM personnel WHERE clearance_lvl > 1) USING (personnel_id)
