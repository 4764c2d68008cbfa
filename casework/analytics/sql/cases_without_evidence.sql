SELECT * FROM ${case_status} ANTI JOIN evidence_items USING (case_id)
