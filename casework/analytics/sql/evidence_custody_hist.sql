WITH handlers AS (
    SELECT custody_id, p_name AS handled_by, dname AS department
    FROM ${signatures} JOIN personnel USING (personnel_id) JOIN department USING (did)
)
SELECT evidence_id, evidence_type, custody_timestamp, transfer_reason, handled_by, department
FROM ${transfers} JOIN evidence_items USING (evidence_id, case_id) JOIN handlers USING (custody_id)
