WITH requests AS MATERIALIZED (
    SELECT DISTINCT row_id, batch_id, personnel_id, table_name AS role FROM intake_rows
    WHERE table_name IN ('detectives', 'forensic_analyst', 'administrative_staff')
), tripped_alone AS MATERIALIZED (
    SELECT row_id, batch_id FROM ${guard_warrant_case_open} WHERE reject_reason IS NOT NULL
    UNION
    SELECT row_id, batch_id FROM requests JOIN ${roles_held} AS held USING (personnel_id)
    WHERE held.role <> requests.role
    UNION
    SELECT later.row_id, batch_id
    FROM requests AS later JOIN requests USING (batch_id, personnel_id)
    WHERE requests.row_id < later.row_id AND requests.role <> later.role
), invalid AS MATERIALIZED (
    SELECT batch_id FROM ${intake_faults} UNION SELECT batch_id FROM tripped_alone
), claims AS MATERIALIZED (
    -- Whichever role an earlier batch has given a person, a batch that asks for one is refused.
    SELECT batch_id, is_stored, coalesce('role|' || personnel_id, key) AS key
    FROM ${intake_keys} LEFT JOIN requests USING (row_id, batch_id)
    ANTI JOIN invalid USING (batch_id)
), refused AS MATERIALIZED (
    FROM invalid UNION FROM ${duplicate_batches}
), tripped AS (
    FROM tripped_alone
    UNION
    SELECT later.row_id, later.batch_id
    FROM requests AS later JOIN requests AS granted USING (personnel_id)
    WHERE granted.batch_id < later.batch_id AND granted.role <> later.role
      AND granted.batch_id NOT IN (FROM refused)
), signals AS (
    SELECT batch_id, '45000' AS sqlstate, min(row_id) AS signal_row_id,
           if(min(row_id) IN (SELECT row_id FROM requests),
              'Personnel already has another specialized role',
              'Cannot issue warrant for non-Open case.') AS message
    FROM tripped
    GROUP BY batch_id
)
SELECT batch_id, count(DISTINCT row_id) AS row_count,
       CASE WHEN sqlstate IS NOT NULL THEN 'signalled'
            WHEN batch_id IN (FROM invalid) THEN 'invalid'
            WHEN batch_id IN (FROM refused) THEN 'duplicate'
            ELSE 'loaded'
       END AS outcome,
       sqlstate, signal_row_id, message
FROM intake_rows LEFT JOIN signals USING (batch_id)
GROUP BY batch_id, sqlstate, signal_row_id, message
