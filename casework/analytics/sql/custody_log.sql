SELECT evidence_id, custody_timestamp, transfer_reason
FROM ${transfers}
WHERE evidence_id IS NOT NULL
