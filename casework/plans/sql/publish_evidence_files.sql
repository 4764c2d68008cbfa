WITH handlers AS (
    SELECT custody_id,
           list({personnel_id: personnel_id, p_name: p_name, dname: dname} ORDER BY personnel_id)
               AS handlers
    FROM ${signatures} JOIN personnel USING (personnel_id) JOIN department USING (did)
    GROUP BY custody_id
), moves AS (
    SELECT evidence_id, case_id,
           list({custody_id: custody_id, custody_timestamp: custody_timestamp,
                 transfer_reason: transfer_reason, handlers: coalesce(handlers.handlers, [])}
                ORDER BY custody_timestamp, custody_id) AS transfers
    FROM ${transfers} LEFT JOIN handlers USING (custody_id)
    GROUP BY evidence_id, case_id
), results AS (
    SELECT evidence_id, case_id,
           list({analysis_id: analysis_id, analysis_date: analysis_date,
                 technique_used: technique_used, findings: findings, personnel_id: personnel_id}
                ORDER BY analysis_id) AS analyses
    FROM lab_analysis
    GROUP BY evidence_id, case_id
)
SELECT evidence_id, case_id, evidence_type,
       coalesce(transfers, []) AS transfers, coalesce(analyses, []) AS analyses
FROM evidence_items
LEFT JOIN moves USING (evidence_id, case_id)
LEFT JOIN results USING (evidence_id, case_id)
