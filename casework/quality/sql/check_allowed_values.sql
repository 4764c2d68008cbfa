WITH cells (table_name, key_id, column_name, bad_value) AS (
    SELECT 'warrant', warrant_id, 'warrant_type', warrant_type FROM warrant
    UNION SELECT 'case_event', case_event_id, 'event_type', event_type FROM case_event
    UNION SELECT 'evidence_items', evidence_id, 'evidence_type', evidence_type FROM evidence_items
    UNION SELECT 'chain_of_custody', custody_id, 'transfer_reason', transfer_reason
          FROM chain_of_custody
    UNION SELECT 'lab_analysis', analysis_id, 'technique_used', technique_used FROM lab_analysis
    UNION SELECT 'judge', judge_id, 'jrole', jrole FROM judge
)
SELECT cells.*
FROM cells
ANTI JOIN ${allowed_values} AS allowed
    ON allowed.column_name = cells.column_name AND allowed.value = lower(bad_value)
WHERE bad_value IS NOT NULL
