WITH signed AS (SELECT * FROM ${transfers} JOIN ${signatures} USING (custody_id))
SELECT evidence_id, evidence_type, custody_id, custody_timestamp, personnel_id
FROM evidence_items LEFT JOIN signed USING (evidence_id)
