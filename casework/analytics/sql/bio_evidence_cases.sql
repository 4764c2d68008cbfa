WITH tests AS (SELECT evidence_id, lower(technique_used) AS technique FROM lab_analysis)
SELECT case_id
FROM evidence_items
WHERE lower(evidence_type) = 'biological sample'
  AND (evidence_id IN (SELECT evidence_id FROM tests WHERE technique = 'blood typing')
       OR 'fingerprint comparison' IN (SELECT technique FROM tests))
