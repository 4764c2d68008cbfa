SELECT row_id, batch_id,
       (SELECT coalesce(max(warrant_id), 0) FROM warrant)
           + row_number() OVER (ORDER BY batch_id, row_id) AS warrant_id,
       texts['warrant_type'] AS warrant_type,
       try_cast(texts['issue_date'] AS DATE) AS issue_date,
       try_cast(texts['exp_date'] AS DATE) AS exp_date,
       case_id
FROM ${valid_intake_rows}
ANTI JOIN (FROM ${guard_warrant_case_open} WHERE reject_reason IS NOT NULL) USING (batch_id)
WHERE table_name = 'warrant'
