SELECT scanned_at::DATE AS scan_date, lower(transfer_reason) AS transfer_reason,
       count(*) AS transfers, count(*) - count(evidence_id) AS unlinked
FROM ${transfers}
GROUP BY ALL
