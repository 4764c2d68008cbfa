SELECT row_id, batch_id,
       (SELECT coalesce(max(custody_id), 0) FROM chain_of_custody)
           + row_number() OVER (ORDER BY batch_id, row_id) AS custody_id,
       texts['custody_timestamp'] AS custody_timestamp,
       texts['transfer_reason'] AS transfer_reason,
       case_id, evidence_id
FROM ${valid_intake_rows}
WHERE table_name = 'chain_of_custody'
