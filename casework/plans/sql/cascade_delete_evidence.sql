WITH items AS (
    SELECT * FROM evidence_items
    SEMI JOIN (FROM change_requests WHERE change_type = 'delete_evidence') USING (evidence_id)
)
SELECT 'evidence_items' AS table_name, evidence_id AS deleted_id, evidence_id, case_id FROM items
UNION ALL
SELECT 'lab_analysis', analysis_id, evidence_id, case_id
FROM lab_analysis SEMI JOIN items USING (evidence_id)
UNION ALL
SELECT 'has', custody_id, evidence_id, case_id FROM ${transfers} SEMI JOIN items USING (evidence_id)
