WITH last_transfers AS (
    SELECT * FROM ${transfers}
    WHERE scanned_at::DATE <= DATE '2025-06-30'
    QUALIFY rank() OVER (PARTITION BY evidence_id ORDER BY scanned_at DESC, custody_id DESC) = 1
)
SELECT evidence_id, item.case_id, custody_id, scanned_at, transfer_reason,
       count(personnel_id) AS handler_count, min(personnel_id) AS holder_id,
       (DATE '2025-06-30' - coalesce(scanned_at::DATE, collection_date))::INT AS idle_days
FROM evidence_items AS item
LEFT JOIN last_transfers USING (evidence_id)
LEFT JOIN ${signatures} USING (custody_id)
GROUP BY ALL
