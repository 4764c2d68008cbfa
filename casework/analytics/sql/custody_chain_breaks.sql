WITH moves AS (
    SELECT custody_id, evidence_id, scanned_at, transfer_reason, collection_date
    FROM ${transfers} JOIN evidence_items USING (evidence_id)
)
SELECT custody_id, evidence_id, 'no_handler' AS finding
FROM moves ANTI JOIN ${signatures} USING (custody_id)
UNION ALL
SELECT custody_id, evidence_id, 'before_collection' FROM moves WHERE scanned_at < collection_date
UNION ALL
SELECT custody_id, evidence_id, 'after_destruction' FROM moves
QUALIFY bool_or(lower(transfer_reason) = 'destroyed') OVER (
    PARTITION BY evidence_id ORDER BY scanned_at, custody_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
