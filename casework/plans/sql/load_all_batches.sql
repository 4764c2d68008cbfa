WITH invalid AS MATERIALIZED (
    SELECT batch_id FROM ${intake_faults}
), claims AS MATERIALIZED (
    SELECT * FROM ${intake_keys} ANTI JOIN invalid USING (batch_id)
)
SELECT batch_id, count(DISTINCT row_id) AS row_count,
       CASE WHEN batch_id IN (FROM invalid) THEN 'invalid'
            WHEN batch_id IN ${duplicate_batches} THEN 'duplicate'
            ELSE 'loaded'
       END AS outcome
FROM intake_rows
GROUP BY batch_id
