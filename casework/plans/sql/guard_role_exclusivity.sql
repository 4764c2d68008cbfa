WITH requests AS (
    SELECT DISTINCT row_id, table_name, personnel_id
    FROM intake_rows
    WHERE table_name IN ('detectives', 'forensic_analyst', 'administrative_staff')
), admitted AS (
    SELECT *
    FROM requests SEMI JOIN personnel USING (personnel_id)
    ANTI JOIN ${roles_held} USING (personnel_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY personnel_id)
), numbered AS (
    SELECT row_id, (SELECT coalesce(max(role_id), 0) FROM ${roles_held} WHERE role = table_name)
                   + row_number() OVER (PARTITION BY table_name ORDER BY row_id) AS role_id
    FROM admitted
), held AS (
    SELECT personnel_id, role FROM ${roles_held} UNION SELECT personnel_id, table_name FROM admitted
)
SELECT row_id, table_name, personnel_id,
       CASE WHEN role_id IS NOT NULL THEN NULL
            WHEN NOT EXISTS (FROM personnel WHERE personnel_id = requests.personnel_id)
                THEN 'Unknown personnel'
            WHEN EXISTS (FROM held
                         WHERE personnel_id = requests.personnel_id AND role <> table_name)
                THEN 'Personnel already has another specialized role'
            ELSE 'Duplicate role'
       END AS reject_reason,
       role_id
FROM requests LEFT JOIN numbered USING (row_id)
