SELECT DISTINCT evidence_id, item.case_id
FROM evidence_items AS item JOIN lab_analysis USING (evidence_id)
WHERE lower(evidence_type) = 'biological sample'
  AND lower(technique_used) IN ('blood typing', 'fingerprint comparison')
