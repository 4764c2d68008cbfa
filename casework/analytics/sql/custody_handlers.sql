SELECT DISTINCT personnel_id, p_name, p_role, evidence_id
FROM personnel JOIN ${signatures} USING (personnel_id) JOIN ${transfers} USING (custody_id)
WHERE evidence_id IS NOT NULL
