SELECT evidence_id, count(*) AS custody_count,
       CASE count(*) WHEN 1 THEN 'INCOMPLETE' WHEN 2 THEN 'MINIMAL' ELSE 'GOOD' END AS chain_status,
       bool_or(lower(transfer_reason) = 'sent to lab') AS sent_to_lab,
       last(transfer_reason ORDER BY scanned_at, custody_id) AS last_reason
FROM ${transfers}
WHERE evidence_id IS NOT NULL
GROUP BY evidence_id
