SELECT evidence_id, evidence_type, chain_status, custody_count,
       if(sent_to_lab, 'Lab Transfer Found', 'No Lab Transfer') AS lab_transfer
FROM evidence_items JOIN ${custody_chains} USING (evidence_id)
