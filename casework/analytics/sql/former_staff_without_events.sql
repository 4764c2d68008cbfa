WITH took_part AS (SELECT personnel_id FROM ${attendances} SEMI JOIN case_event USING (case_id))
SELECT personnel_id, p_name, dname
FROM personnel JOIN department USING (did) ANTI JOIN took_part USING (personnel_id)
WHERE end_date IS NOT NULL
