WITH people AS (
    SELECT personnel_id FROM personnel SEMI JOIN department USING (did)
), judged AS (
    SELECT table_name,
           CASE WHEN did NOT IN (SELECT did FROM department) AND did IS NOT NULL THEN 'did'
                WHEN table_name = 'handled_by' AND warrant_id IS NOT NULL AND warrant_id NOT IN (
                    SELECT warrant_id FROM warrant SEMI JOIN case_record USING (case_id)
                ) THEN 'warrant_id'
                WHEN personnel_id NOT IN (FROM people) AND personnel_id IS NOT NULL
                    THEN 'personnel_id'
                WHEN oversee_did NOT IN (SELECT did FROM department) AND oversee_did IS NOT NULL
                    THEN 'oversee_did'
                WHEN judge_id NOT IN (SELECT judge_id FROM judge) AND judge_id IS NOT NULL
                    THEN 'judge_id'
                WHEN custody_id NOT IN (SELECT custody_id FROM chain_of_custody)
                    AND custody_id IS NOT NULL THEN 'custody_id'
                WHEN case_id NOT IN (SELECT case_id FROM case_record) AND case_id IS NOT NULL
                    THEN 'case_id'
                WHEN evidence_id IS NOT NULL AND evidence_id NOT IN (
                    SELECT evidence_id FROM evidence_items SEMI JOIN case_record USING (case_id)
                ) THEN 'evidence_id'
                WHEN case_event_id IS NOT NULL AND case_event_id NOT IN (
                    SELECT case_event_id FROM case_event SEMI JOIN case_record USING (case_id)
                ) THEN 'case_event_id'
           END AS column_name
    FROM (SELECT DISTINCT * FROM ${relation_rows})
)
SELECT *, count(*) AS rows_moved FROM judged WHERE column_name IS NOT NULL GROUP BY ALL
