-- The natural key of each intake row that has one, and whether a stored row has it too.
WITH sent AS (
    SELECT row_id, batch_id, table_name,
           table_name || '|' || CASE
               WHEN table_name = 'department' THEN lower(texts['dname'])
               WHEN table_name = 'crime_type' THEN case_id || '|' || lower(texts['crime_type'])
               WHEN table_name = 'handle' THEN personnel_id || '|' || case_id
               WHEN table_name = 'lab_analysis'
                   THEN concat_ws('|', personnel_id, evidence_id, case_id)
               WHEN table_name IN ('detectives', 'forensic_analyst', 'administrative_staff')
                   THEN personnel_id::VARCHAR
           END AS key
    FROM ${valid_intake_rows}
), stored_keys (key) AS (
    SELECT 'department|' || lower(dname) FROM department
    UNION SELECT concat_ws('|', 'lab_analysis', personnel_id, evidence_id, case_id)
          FROM lab_analysis
    UNION SELECT table_name || '|' || row_key FROM ${relation_rows}
          WHERE table_name NOT IN ('department', 'lab_analysis')
)
SELECT *, key IN (FROM stored_keys) AS is_stored FROM sent WHERE key IS NOT NULL
