WITH working AS (
    SELECT case_id, personnel_id
    FROM ${assignments} JOIN personnel USING (personnel_id)
    WHERE end_date IS NULL
)
SELECT case_id,
       count(DISTINCT evidence_id) AS nb_of_evidence_items,
       count(DISTINCT personnel_id) AS nb_of_working_personnel
FROM ${case_status} LEFT JOIN evidence_items USING (case_id) LEFT JOIN working USING (case_id)
WHERE case_status = 'Closed'
GROUP BY case_id
