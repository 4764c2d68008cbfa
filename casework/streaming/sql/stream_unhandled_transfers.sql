SELECT custody_id, evidence_id, transfer_reason, scanned_at
FROM ${transfers} ANTI JOIN ${signatures} USING (custody_id)
