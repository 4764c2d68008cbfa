SELECT personnel_id, 'detectives' AS role, handler_id AS role_id
FROM personnel WHERE handler_id IS NOT NULL
UNION ALL
SELECT personnel_id, 'forensic_analyst', analyst_id FROM personnel WHERE analyst_id IS NOT NULL
UNION ALL
SELECT personnel_id, 'administrative_staff', staff_id FROM personnel WHERE staff_id IS NOT NULL
