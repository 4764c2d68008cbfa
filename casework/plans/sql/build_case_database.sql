WITH relations (table_name) AS (
    SELECT unnest(['department', 'judge', 'personnel', 'case_record', 'warrant', 'case_event',
                   'evidence_items', 'lab_analysis', 'chain_of_custody', 'has', 'crime_type',
                   'contact_info', 'jcontact_info', 'detectives', 'forensic_analyst',
                   'administrative_staff', 'handle', 'participate', 'part_of', 'handled_by'])
)
SELECT table_name, count(DISTINCT row_key) AS row_count
FROM relations LEFT JOIN ${relation_rows} USING (table_name)
GROUP BY table_name
