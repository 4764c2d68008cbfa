WITH targets (table_name, key_id) AS (
    SELECT 'department', did FROM change_requests SEMI JOIN department USING (did)
    WHERE change_type = 'delete_department'
    UNION
    SELECT 'personnel', personnel_id FROM change_requests SEMI JOIN personnel USING (personnel_id)
    WHERE change_type = 'delete_person'
), blockers (table_name, key_id, blocked_by) AS (
    SELECT 'department', did, 'personnel' FROM personnel
    UNION ALL
    SELECT 'department', oversee_did, 'administrative_staff'
    FROM personnel WHERE staff_id IS NOT NULL
    UNION ALL
    SELECT 'personnel', personnel_id, 'lab_analysis' FROM lab_analysis
)
SELECT *, count(*) AS blocking_rows
FROM targets JOIN blockers USING (table_name, key_id)
GROUP BY ALL
