WITH shared AS (
    SELECT 'department' AS table_name, list(did) AS ids FROM department GROUP BY lower(dname)
    UNION ALL
    SELECT 'lab_analysis', list(analysis_id)
    FROM lab_analysis GROUP BY personnel_id, evidence_id, case_id
    UNION ALL
    SELECT role, list(personnel_id) FROM ${roles_held} GROUP BY role, role_id
)
SELECT table_name, unnest(ids) AS key_id, list_min(ids) AS first_id, len(ids) AS copies
FROM shared
WHERE len(ids) > 1
