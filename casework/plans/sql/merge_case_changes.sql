WITH winners AS (
    SELECT * EXCLUDE (requested_at, change_id) FROM ${case_upserts}
    QUALIFY rank() OVER (PARTITION BY case_id ORDER BY requested_at DESC, change_id DESC) = 1
), changed AS (
    SELECT * FROM winners EXCEPT SELECT * FROM ${case_status}
)
SELECT *, if(case_id IN (SELECT case_id FROM case_record), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM ${case_status} ANTI JOIN changed USING (case_id)
