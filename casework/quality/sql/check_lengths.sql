WITH texts (table_name, column_name, key_id, text, longest) AS (
    SELECT 'department', 'dname', did, dname, 30 FROM department
    UNION ALL SELECT 'judge', 'jname', judge_id, jname, 15 FROM judge
    UNION ALL SELECT 'judge', 'jrole', judge_id, jrole, 15 FROM judge
    UNION ALL SELECT 'judge', 'contact_info', judge_id, unnest(contact_info), 100 FROM judge
    UNION ALL SELECT 'personnel', 'p_name', personnel_id, p_name, 20 FROM personnel
    UNION ALL SELECT 'personnel', 'p_role', personnel_id, p_role, 20 FROM personnel
    UNION ALL SELECT 'personnel', 'contact_info', personnel_id, unnest(contact_info), 100
              FROM personnel
    UNION ALL SELECT 'case_record', 'crime_types', case_id, unnest(crime_types), 20 FROM case_record
    UNION ALL SELECT 'warrant', 'warrant_type', warrant_id, warrant_type, 15 FROM warrant
    UNION ALL SELECT 'case_event', 'event_type', case_event_id, event_type, 25 FROM case_event
    UNION ALL SELECT 'case_event', 'notes', case_event_id, notes, 100 FROM case_event
    UNION ALL SELECT 'evidence_items', 'storage_loct', evidence_id, storage_loct, 50
              FROM evidence_items
    UNION ALL SELECT 'evidence_items', 'evidence_type', evidence_id, evidence_type, 20
              FROM evidence_items
    UNION ALL SELECT 'lab_analysis', 'findings', analysis_id, findings, 100 FROM lab_analysis
    UNION ALL SELECT 'lab_analysis', 'technique_used', analysis_id, technique_used, 30
              FROM lab_analysis
    UNION ALL SELECT 'chain_of_custody', 'transfer_reason', custody_id, transfer_reason, 35
              FROM chain_of_custody
)
SELECT table_name, column_name, key_id, max(length(text))::INT AS text_length
FROM texts
WHERE length(text) > longest
GROUP BY ALL
