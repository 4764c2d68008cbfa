WITH ids (row_id, batch_id, table_name, column_name, id, is_stored) AS (
    SELECT row_id, batch_id, table_name, 'case_id', case_id,
           case_id IN (SELECT case_id FROM case_record)
    FROM intake_rows
    WHERE table_name IN ('warrant', 'case_event', 'evidence_items', 'crime_type', 'lab_analysis',
                         'chain_of_custody', 'handle')
    UNION
    SELECT row_id, batch_id, table_name, 'evidence_id', evidence_id,
           evidence_id IN (SELECT evidence_id FROM evidence_items)
    FROM intake_rows WHERE table_name IN ('lab_analysis', 'chain_of_custody')
    UNION
    SELECT row_id, batch_id, table_name, 'personnel_id', personnel_id,
           personnel_id IN (SELECT personnel_id FROM personnel)
    FROM intake_rows
    WHERE table_name IN ('lab_analysis', 'handle', 'detectives', 'forensic_analyst',
                         'administrative_staff')
    UNION
    SELECT row_id, batch_id, table_name, 'did', did, did IN (SELECT did FROM department)
    FROM intake_rows
    WHERE table_name = 'personnel' OR (table_name = 'administrative_staff' AND did IS NOT NULL)
), cells AS (
    SELECT * FROM ${intake_entries}
    UNION ALL
    SELECT row_id, batch_id, table_name, column_name, true, NULL,
           CASE WHEN id IS NULL THEN 'not_null' WHEN NOT is_stored THEN 'foreign_key' END
    FROM ids
)
SELECT * FROM cells WHERE rule IS NOT NULL
UNION
SELECT row_id, batch_id, table_name, 'table_name', true, NULL, 'unknown_table'
FROM intake_rows ANTI JOIN cells USING (row_id)
