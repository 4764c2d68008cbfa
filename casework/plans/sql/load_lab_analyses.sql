WITH claims AS MATERIALIZED (SELECT * FROM ${intake_keys} WHERE table_name = 'lab_analysis')
SELECT row_id, batch_id,
       (SELECT coalesce(max(analysis_id), 0) FROM lab_analysis)
           + row_number() OVER (ORDER BY batch_id, row_id) AS analysis_id,
       texts['findings'] AS findings,
       texts['technique_used'] AS technique_used,
       try_cast(texts['analysis_date'] AS DATE) AS analysis_date,
       personnel_id, case_id, evidence_id
FROM ${valid_intake_rows} ANTI JOIN ${duplicate_batches} USING (batch_id)
WHERE table_name = 'lab_analysis'
